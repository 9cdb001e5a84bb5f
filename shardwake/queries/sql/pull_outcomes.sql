WITH failures AS (
    SELECT shard_iterator AS iterator, count(error_text) AS n_failed FROM record_pages GROUP BY shard_iterator
),
steps AS (
    SELECT pull_id, iterator, page_no, call_id, n_failed, coalesce(len(elements), 0) AS n_elements,
        [lpad(e.sequence_number, 40, '0') FOR e IN elements IF e.sequence_number ~ '^[0-9]{1,40}$'] AS seq_keys,
        CASE
            WHEN iterator IS NULL THEN 'not_opened'
            WHEN call_id IS NULL THEN if(n_failed > 0, 'failed', 'waiting')
            WHEN next_iterator IS NULL THEN 'exhausted'
            ELSE 'looped'
        END AS ending
    FROM shard_pulls
    LEFT JOIN reached USING (pull_id)
    LEFT JOIN answers USING (iterator)
    LEFT JOIN failures USING (iterator)
)
SELECT pull_id, last(ending ORDER BY page_no) AS outcome, max(iterator) FILTER (call_id IS NULL) AS resume_iterator,
    count(call_id) AS n_pages, count(call_id) FILTER (n_elements = 0) AS n_empty_pages,
    sum(n_elements)::BIGINT AS n_records, coalesce(sum(n_failed), 0)::BIGINT AS n_failed_calls,
    max(list_max(seq_keys)) AS last_seq_key
FROM steps
GROUP BY pull_id
