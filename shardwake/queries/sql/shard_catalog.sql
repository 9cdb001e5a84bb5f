WITH seen AS (
    SELECT stream_arn, shard_id,
        last(parent_shard_id ORDER BY observed_at) AS parent_shard_id,
        last(start_key ORDER BY observed_at) AS start_key,
        last(end_key ORDER BY observed_at) AS end_key,
        min(observed_at) AS first_seen_at,
        max(observed_at) AS last_seen_at,
        min(observed_at) FILTER (NOT is_open) AS closed_seen_at
    FROM entries SEMI JOIN complete_polls USING (stream_arn, observed_at)
    GROUP BY stream_arn, shard_id
)
SELECT *,
    (SELECT min(observed_at) FROM complete_polls p WHERE p.stream_arn = seen.stream_arn AND observed_at > last_seen_at)
        AS trimmed_at
FROM seen
