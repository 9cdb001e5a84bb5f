SELECT stream_arn, shard_id, seq_key, delivery_id, event_id, event_name, new_image, landed_at, n_deliveries, n_rows
FROM records
JOIN (
    SELECT stream_arn, shard_id, seq_key, count(DISTINCT delivery_id) AS n_deliveries, count(*) AS n_rows
    FROM deliveries GROUP BY ALL
) USING (stream_arn, shard_id, seq_key)
