WITH in_runs AS (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY reader_id ORDER BY report_no))::INT AS run_no
    FROM (
        SELECT *, row_number() OVER (PARTITION BY reader_id ORDER BY reported_at, status_id) AS report_no,
            report_no = 1 OR status IN ('start', 'before-start') AS begins
        FROM reports
    )
)
SELECT reader_id, run_no, min(reported_at) AS began_at, max(reported_at) AS last_report_at,
    max_by(if(status IN ('exhausted', 'shutting-down', 'before-start'), status, 'unfinished'), report_no) AS outcome,
    count(*) AS n_reports,
    count(*) FILTER (error_text = 'timeout') AS n_timeouts,
    count(*) FILTER (error_text <> 'timeout') AS n_errors,
    max_by(seq_key, report_no) FILTER (seq_key IS NOT NULL) AS last_seq_key
FROM in_runs
GROUP BY reader_id, run_no
