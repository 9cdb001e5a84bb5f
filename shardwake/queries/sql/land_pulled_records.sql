WITH pulled AS (
    SELECT pull_id, page_no, fetched_at, generate_subscripts(elements, 1) AS place, unnest(elements) AS element
    FROM reached JOIN answers USING (iterator)
)
SELECT (SELECT coalesce(max(delivery_id), 0) FROM change_records)
        + row_number() OVER (ORDER BY fetched_at, pull_id, page_no, place) AS delivery_id,
    stream_arn, shard_id, element.*, fetched_at AS landed_at
FROM pulled JOIN shard_pulls USING (pull_id)
