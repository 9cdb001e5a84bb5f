SELECT reader_id, shard_id, saved_key, greatest(saved_key, delivered_key) AS position_key,
    saved_key IS NULL OR saved_key < position_key AS advanced
FROM saved
FULL JOIN (SELECT reader_id, shard_id, max(seq_key) AS delivered_key FROM admitted GROUP BY ALL)
    USING (reader_id, shard_id)
