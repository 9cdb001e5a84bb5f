SELECT stream_arn, shard_id, seq_key, event_id, event_name, changed_at
FROM records JOIN tree USING (stream_arn, shard_id)
