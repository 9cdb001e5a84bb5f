SELECT reader_id, shard_id, seq_key, stream_arn, saved_key AS resumed_from,
    row_number() OVER (PARTITION BY reader_id, shard_id ORDER BY seq_key) AS shard_pos, event_name, new_image
FROM unread
