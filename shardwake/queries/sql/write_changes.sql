SELECT unnest(['parquet', 'json']) AS file_format, stream_arn, shard_id, count(*) AS n_records,
    min(seq_key) AS first_seq_key, max(seq_key) AS last_seq_key,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, count(new_image) AS n_new_images,
    coalesce(sum(length(new_image)), 0)::BIGINT AS image_chars
FROM records
GROUP BY stream_arn, shard_id
