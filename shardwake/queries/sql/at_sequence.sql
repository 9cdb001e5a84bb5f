SELECT reader_id, shard_id, seq_key, seq_key = checkpoint_key AS is_checkpoint, event_id, event_name
FROM admitted SEMI JOIN stream_scope USING (reader_id, shard_id)
WHERE kind = 'at-sequence-number'
