WITH parents AS (
    SELECT stream_arn, parent_shard_id AS shard_id FROM listed
)
SELECT stream_arn, shard_id, 'unreachable' AS finding FROM listed ANTI JOIN tree USING (stream_arn, shard_id)
UNION ALL
SELECT stream_arn, shard_id, 'bad_bound' FROM listed WHERE start_key IS NULL OR NOT is_open AND end_key IS NULL
UNION ALL
SELECT stream_arn, shard_id, 'inverted_range' FROM listed WHERE end_key < start_key
UNION ALL
SELECT s.stream_arn, s.shard_id, 'overlaps_parent'
FROM listed s JOIN listed p ON p.stream_arn = s.stream_arn AND p.shard_id = s.parent_shard_id
WHERE s.start_key <= p.end_key
UNION ALL
SELECT stream_arn, shard_id, 'open_parent' FROM listed SEMI JOIN parents USING (stream_arn, shard_id) WHERE is_open
UNION ALL
SELECT stream_arn, shard_id, 'dead_end' FROM listed ANTI JOIN parents USING (stream_arn, shard_id) WHERE NOT is_open
