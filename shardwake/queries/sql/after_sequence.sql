SELECT reader_id, shard_id, seq_key, event_id, event_name
FROM admitted SEMI JOIN stream_scope USING (reader_id, shard_id)
WHERE kind = 'after-sequence-number'
