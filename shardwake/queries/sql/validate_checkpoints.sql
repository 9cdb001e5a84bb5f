SELECT reader_id,
    CASE
        WHEN iterator_type IS NULL
            OR iterator_type NOT IN ('trim-horizon', 'latest', 'at-sequence-number', 'after-sequence-number')
            THEN 'unknown_kind'
        WHEN kind IS NULL THEN if(sequence_number IS NULL, 'missing_number', 'bad_number')
        WHEN observed_at IS NULL THEN 'unknown_stream'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'ok', checkpoint_key, NULL) AS checkpoint_key,
    coalesce(record_batch_size, 100) AS record_batch_size,
    coalesce(timeout_ms, 5000) AS timeout_ms
FROM readers LEFT JOIN current_polls USING (stream_arn) LEFT JOIN valid_readers USING (reader_id)
