SELECT stream_arn, shard_id,
    (row_number() OVER (PARTITION BY stream_arn ORDER BY page_no, place) - 1)::INT AS listing_pos,
    parent_shard_id, start_key, end_key, is_open
FROM listed
