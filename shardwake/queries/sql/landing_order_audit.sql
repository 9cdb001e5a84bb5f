WITH above AS (
    SELECT a.stream_arn, a.shard_id, max(r.landed_at) AS ancestors_landed_at
    FROM (SELECT stream_arn, shard_id, unnest(ancestors) AS ancestor_id FROM tree) a
    JOIN records r ON r.stream_arn = a.stream_arn AND r.shard_id = a.ancestor_id
    GROUP BY ALL
)
SELECT stream_arn, shard_id, count(*) AS n_records, ancestors_landed_at,
    count(*) FILTER (landed_at < ancestors_landed_at) AS n_early
FROM records JOIN tree USING (stream_arn, shard_id) LEFT JOIN above USING (stream_arn, shard_id)
GROUP BY stream_arn, shard_id, ancestors_landed_at
