SELECT reader_id, count(seq_key) AS n_unread, count(DISTINCT u.shard_id) AS n_shards,
    coalesce(sum(size_bytes), 0)::BIGINT AS unread_bytes, count(t.shard_id) AS n_expired,
    min(changed_at) AS oldest_unread_at
FROM valid_readers
LEFT JOIN unread u USING (reader_id)
LEFT JOIN trimmed t ON t.stream_arn = u.stream_arn AND t.shard_id = u.shard_id
GROUP BY reader_id
