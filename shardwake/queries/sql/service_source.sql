SELECT pull_id, row_number() OVER (PARTITION BY pull_id ORDER BY page_no, place) AS record_no,
    stream_arn, shard_id, page_no,
    if(sequence_number ~ '^[0-9]{1,40}$', lpad(sequence_number, 40, '0'), NULL) AS seq_key,
    event_name, key_attrs, new_image
FROM (
    SELECT pull_id, page_no, generate_subscripts(elements, 1) AS place, unnest(elements, recursive := true)
    FROM reached JOIN answers USING (iterator)
)
JOIN shard_pulls USING (pull_id)
