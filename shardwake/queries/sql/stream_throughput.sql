SELECT stream_arn, date_trunc('hour', changed_at) AS hour_start, count(*) AS n_records,
    count(*) FILTER (event_name = 'INSERT') AS n_inserts,
    count(*) FILTER (event_name = 'MODIFY') AS n_modifies,
    count(*) FILTER (event_name = 'REMOVE') AS n_removes,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    count(*) FILTER (landed_at > changed_at + INTERVAL 10 MINUTES) AS n_late
FROM records WHERE changed_at IS NOT NULL
GROUP BY ALL
