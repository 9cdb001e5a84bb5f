WITH RECURSIVE
deliveries AS (
    SELECT *, if(sequence_number ~ '^[0-9]{1,40}$', lpad(sequence_number, 40, '0'), NULL) AS seq_key
    FROM change_records
),
records AS (
    SELECT * FROM deliveries WHERE seq_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stream_arn, shard_id, seq_key ORDER BY delivery_id) = 1
),
complete_polls AS (
    SELECT DISTINCT stream_arn, observed_at FROM stream_descriptions WHERE last_evaluated_shard_id IS NULL
),
current_polls AS (
    SELECT stream_arn, max(observed_at) AS observed_at FROM complete_polls GROUP BY stream_arn
),
entries AS (
    SELECT stream_arn, observed_at, page_no, place, shard_id, parent_shard_id,
        if(starting_sequence_number ~ '^[0-9]{1,40}$', lpad(starting_sequence_number, 40, '0'), NULL) AS start_key,
        if(ending_sequence_number ~ '^[0-9]{1,40}$', lpad(ending_sequence_number, 40, '0'), NULL) AS end_key,
        coalesce(ending_sequence_number ~ '^[[:space:]]*$', true) AS is_open
    FROM (
        SELECT stream_arn, observed_at, page_no, generate_subscripts(shards, 1) AS place,
            unnest(shards, recursive := true)
        FROM stream_descriptions
    )
    WHERE shard_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stream_arn, observed_at, shard_id ORDER BY page_no, place) = 1
),
listed AS (
    SELECT * FROM entries SEMI JOIN current_polls USING (stream_arn, observed_at)
),
trimmed AS (
    SELECT stream_arn, shard_id FROM entries e JOIN current_polls p USING (stream_arn)
    WHERE e.observed_at < p.observed_at
    EXCEPT
    SELECT stream_arn, shard_id FROM listed
),
-- The listed shards that have a depth, each with its ancestors from the root down.
tree AS (
    SELECT s.*, 0 AS depth, []::VARCHAR[] AS ancestors
    FROM listed s ANTI JOIN listed p ON p.stream_arn = s.stream_arn AND p.shard_id = s.parent_shard_id
    UNION ALL
    SELECT s.*, p.depth + 1, list_append(p.ancestors, p.shard_id)
    FROM listed s JOIN tree p ON p.stream_arn = s.stream_arn AND p.shard_id = s.parent_shard_id
),
valid_readers AS (
    SELECT reader_id, stream_arn, iterator_type AS kind, started_at,
        if(iterator_type LIKE '%-number', lpad(sequence_number, 40, '0'), NULL) AS checkpoint_key
    FROM readers
    WHERE iterator_type IN ('trim-horizon', 'latest')
        OR iterator_type IN ('at-sequence-number', 'after-sequence-number') AND sequence_number ~ '^[0-9]{1,40}$'
),
anchors AS (
    SELECT reader_id, first(shard_id ORDER BY page_no, place) AS anchor_id, count(*) AS n_holding
    FROM valid_readers JOIN listed USING (stream_arn)
    WHERE start_key <= checkpoint_key AND (is_open OR checkpoint_key <= end_key)
    GROUP BY reader_id
),
stream_scope AS (
    SELECT * FROM valid_readers JOIN tree USING (stream_arn)
    WHERE if(kind = 'latest', is_open, coalesce(end_key >= checkpoint_key, true))
),
tips AS (
    SELECT reader_id, shard_id, max(seq_key) AS tip_key
    FROM valid_readers JOIN deliveries USING (stream_arn)
    WHERE kind = 'latest' AND landed_at <= started_at
    GROUP BY ALL
),
admitted AS (
    SELECT * FROM valid_readers JOIN records USING (stream_arn) LEFT JOIN tips USING (reader_id, shard_id)
    WHERE CASE kind
        WHEN 'at-sequence-number' THEN seq_key >= checkpoint_key
        WHEN 'after-sequence-number' THEN seq_key > checkpoint_key
        ELSE tip_key IS NULL OR seq_key > tip_key
    END
),
saved AS (
    SELECT reader_id, shard_id, max(lpad(sequence_number, 40, '0')) AS saved_key
    FROM saved_positions SEMI JOIN valid_readers USING (reader_id)
    WHERE sequence_number ~ '^[0-9]{1,40}$'
    GROUP BY ALL
),
unread AS (
    SELECT * FROM admitted LEFT JOIN saved USING (reader_id, shard_id) WHERE saved_key IS NULL OR seq_key > saved_key
),
reports AS (
    SELECT DISTINCT *, if(sequence_number ~ '^[0-9]{1,40}$', lpad(sequence_number, 40, '0'), NULL) AS seq_key
    FROM reader_statuses
),
answers AS (
    SELECT shard_iterator AS iterator, call_id, next_iterator, fetched_at, records AS elements
    FROM record_pages WHERE error_text IS NULL
    QUALIFY row_number() OVER (PARTITION BY shard_iterator ORDER BY call_id) = 1
),
-- The iterators that each pull gets to, answered or not.
reached AS (
    SELECT pull_id, first_iterator AS iterator, 1 AS page_no, [first_iterator] AS used
    FROM shard_pulls WHERE first_iterator IS NOT NULL
    UNION ALL
    SELECT pull_id, next_iterator, page_no + 1, list_append(used, next_iterator)
    FROM reached JOIN answers USING (iterator)
    WHERE NOT list_contains(used, next_iterator)
)
