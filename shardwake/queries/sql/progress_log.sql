SELECT stream_arn, shard_id, hour_start, count(seq_key) AS n_records, count(*) - count(seq_key) AS n_rejected,
    max(max(seq_key)) OVER (PARTITION BY stream_arn, shard_id ORDER BY hour_start) AS last_seq_key
FROM (SELECT DISTINCT *, date_trunc('hour', landed_at) AS hour_start FROM deliveries)
GROUP BY stream_arn, shard_id, hour_start
