WITH bounds AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY stream_arn, shard_id ORDER BY observed_at DESC) = 1
)
SELECT stream_arn, shard_id, seq_key,
    CASE
        WHEN observed_at IS NULL THEN 'unknown_shard'
        WHEN seq_key < start_key THEN 'below_start'
        WHEN seq_key > end_key THEN 'above_end'
    END AS finding,
    start_key, end_key
FROM records LEFT JOIN bounds USING (stream_arn, shard_id)
WHERE finding IS NOT NULL
