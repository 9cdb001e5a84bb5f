SELECT stream_arn, shard_id, seq_key, row_number() OVER shard AS shard_pos,
    (row_number() OVER shard + 99) // 100 AS page_no, event_name, key_attrs, new_image
FROM records
WINDOW shard AS (PARTITION BY stream_arn, shard_id ORDER BY seq_key)
