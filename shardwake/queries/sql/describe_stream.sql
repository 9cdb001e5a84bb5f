SELECT stream_arn, observed_at, stream_label, stream_status, stream_view_type, created_at, table_name,
    [k.attribute_name FOR k IN key_schema IF k.key_type = 'HASH'][1] AS hash_key,
    [k.attribute_name FOR k IN key_schema IF k.key_type = 'RANGE'][1] AS range_key,
    (count(DISTINCT page_no) OVER (PARTITION BY stream_arn))::INT AS n_pages,
    (SELECT count(*) FROM listed s WHERE s.stream_arn = d.stream_arn)::INT AS n_shards
FROM stream_descriptions d SEMI JOIN current_polls USING (stream_arn, observed_at)
QUALIFY row_number() OVER (PARTITION BY stream_arn ORDER BY page_no) = 1
