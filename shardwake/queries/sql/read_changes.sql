SELECT reader_id, row_number() OVER (PARTITION BY reader_id ORDER BY depth, shard_id, seq_key) AS delivery_no,
    stream_arn, shard_id, seq_key, event_id, event_name, key_attrs, new_image, old_image
FROM admitted JOIN stream_scope USING (reader_id, stream_arn, shard_id)
