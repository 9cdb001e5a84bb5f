WITH states AS (
    SELECT *,
        (SELECT count(*) FROM unread u WHERE u.reader_id = s.reader_id AND u.shard_id = s.shard_id) AS n_unread
    FROM stream_scope s
),
pending AS (
    SELECT reader_id, list(shard_id) AS pending_ids FROM states WHERE is_open OR n_unread > 0 GROUP BY reader_id
)
SELECT reader_id, shard_id, n_unread, if(is_open OR n_unread > 0, 'pending', 'processed') AS state,
    state = 'pending' AND NOT list_has_any(ancestors, pending_ids) AS is_ready
FROM states LEFT JOIN pending USING (reader_id)
