WITH passed AS (
    SELECT * FROM (SELECT DISTINCT * FROM deliveries)
    WINDOW earlier AS (
        PARTITION BY stream_arn, shard_id ORDER BY delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY seq_key > coalesce(max(seq_key) OVER earlier, '')
)
SELECT stream_arn, shard_id, seq_key, delivery_id,
    row_number() OVER (PARTITION BY stream_arn, shard_id ORDER BY delivery_id) AS emit_no, event_name
FROM passed
