SELECT stream_arn, shard_id, parent_shard_id, start_key, observed_at FROM listed WHERE is_open
