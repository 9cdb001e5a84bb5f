SELECT stream_arn, shard_id, seq_key, event_id, event_name, key_attrs, new_image, old_image, changed_at
FROM records JOIN tree USING (stream_arn, shard_id)
QUALIFY row_number() OVER (PARTITION BY stream_arn ORDER BY depth, shard_id, seq_key) = 1
