SELECT reader_id, status, error_text, reported_at, idle_refreshes,
    coalesce(
        list_unique([id FOR id IN pending_shard_ids IF list_contains(processed_shard_ids, id) IS NOT TRUE]), 0
    )::INT AS n_pending,
    first_value(seq_key IGNORE NULLS) OVER latest_first AS position_key,
    count(*) FILTER (error_text = 'timeout') OVER latest_first AS n_timeouts,
    count(*) FILTER (error_text <> 'timeout') OVER latest_first AS n_errors
FROM reports
WINDOW latest_first AS (
    PARTITION BY reader_id ORDER BY reported_at DESC, status_id DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER latest_first = 1
