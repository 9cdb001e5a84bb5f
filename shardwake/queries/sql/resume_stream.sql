SELECT stream_arn, shard_id, seq_key, if(min(landed_at) < TIMESTAMP '2025-03-04', 1, 2) AS run_no
FROM deliveries WHERE seq_key IS NOT NULL
GROUP BY stream_arn, shard_id, seq_key
