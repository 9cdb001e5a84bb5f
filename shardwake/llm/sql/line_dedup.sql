WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
        [line, lead(line) OVER onward, lead(line, 2) OVER onward] AS content
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number FROM later
), runs AS (
    SELECT doc_id, {'start': min(number)::INT, 'end': max(number)::INT + 1} AS run, count(*) AS n_lines
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS island FROM removed)
    GROUP BY doc_id, island
), losses AS (
    SELECT doc_id, list(run ORDER BY run) AS removed_lines, sum(n_lines) AS n_lines FROM runs GROUP BY doc_id
), kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN documents.text IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(losses.removed_lines, []) AS removed_lines, coalesce(losses.n_lines, 0)::BIGINT AS n_removed_lines
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN losses USING (doc_id)
