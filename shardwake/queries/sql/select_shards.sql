WITH selected AS (
    SELECT reader_id, 'stream' AS scope, shard_id, depth FROM stream_scope
    UNION ALL
    SELECT reader_id, 'lineage', shard_id, depth FROM stream_scope WHERE checkpoint_key IS NULL
    UNION ALL
    SELECT reader_id, 'lineage', shard_id, depth
    FROM valid_readers JOIN anchors USING (reader_id) JOIN tree USING (stream_arn)
    WHERE shard_id = anchor_id OR list_contains(ancestors, anchor_id)
)
SELECT *, (row_number() OVER (PARTITION BY reader_id, scope ORDER BY depth, shard_id))::INT AS read_order
FROM selected
