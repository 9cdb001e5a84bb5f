SELECT reader_id, shard_id, seq_key, tip_key, event_name, landed_at FROM admitted WHERE kind = 'latest'
