SELECT DISTINCT delivery_id, sequence_number,
    CASE WHEN sequence_number IS NULL THEN 'missing' WHEN seq_key IS NULL THEN 'invalid' ELSE 'valid' END AS verdict,
    seq_key
FROM deliveries
