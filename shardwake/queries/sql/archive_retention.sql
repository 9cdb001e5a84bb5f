SELECT stream_arn, shard_id, n_records, coalesce(n_readers, 0) AS n_waiting, t.shard_id IS NOT NULL AS is_trimmed,
    if(is_trimmed AND n_waiting = 0, 'drop', 'keep') AS action
FROM (SELECT stream_arn, shard_id, count(*) AS n_records FROM records GROUP BY ALL)
LEFT JOIN (SELECT stream_arn, shard_id, count(DISTINCT reader_id) AS n_readers FROM unread GROUP BY ALL)
    USING (stream_arn, shard_id)
LEFT JOIN trimmed t USING (stream_arn, shard_id)
