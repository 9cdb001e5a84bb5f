WITH states AS (
    SELECT *, if(checkpoint_key IS NULL, NULL, coalesce(seq_key, checkpoint_key)) AS state_key
    FROM valid_readers JOIN reports USING (reader_id)
    WHERE pending_shard_ids IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY reader_id ORDER BY reported_at DESC, status_id DESC) = 1
),
state_anchors AS (
    SELECT reader_id, first(shard_id ORDER BY page_no, place) AS anchor_id
    FROM states JOIN listed USING (stream_arn)
    WHERE start_key <= state_key AND (is_open OR state_key <= end_key)
    GROUP BY reader_id
)
SELECT reader_id, shard_id, (row_number() OVER (PARTITION BY reader_id ORDER BY depth, shard_id))::INT AS queue_order
FROM states JOIN tree USING (stream_arn) LEFT JOIN state_anchors USING (reader_id)
WHERE (kind = 'trim-horizon' OR kind = 'latest' AND is_open OR list_contains(ancestors || [shard_id], anchor_id))
    AND list_contains(list_concat(pending_shard_ids, processed_shard_ids), shard_id) IS NOT TRUE
