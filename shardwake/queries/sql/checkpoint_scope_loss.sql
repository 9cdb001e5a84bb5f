WITH owed AS (
    SELECT reader_id, seq_key, list_contains(ancestors || [shard_id], anchor_id) IS TRUE AS in_lineage
    FROM admitted JOIN stream_scope USING (reader_id, shard_id) LEFT JOIN anchors USING (reader_id)
)
SELECT reader_id, anchor_id AS anchor_shard_id, count(seq_key) AS n_stream,
    count(*) FILTER (in_lineage) AS n_lineage, count(*) FILTER (NOT in_lineage) AS n_missed,
    min(seq_key) FILTER (NOT in_lineage) AS first_missed_key
FROM valid_readers LEFT JOIN anchors USING (reader_id) LEFT JOIN owed USING (reader_id)
WHERE checkpoint_key IS NOT NULL
GROUP BY reader_id, anchor_id
