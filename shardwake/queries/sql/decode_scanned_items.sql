SELECT scan_row_id, attr_pos, attr_name,
    CASE
        WHEN s IS NOT NULL THEN 'S'
        WHEN n IS NOT NULL THEN 'N'
        WHEN null_flag IS NOT NULL THEN 'NULL'
        WHEN bool_flag IS NOT NULL THEN 'BOOL'
        WHEN ss IS NOT NULL THEN 'SS'
        WHEN ns IS NOT NULL THEN 'NS'
        WHEN bs IS NOT NULL THEN 'BS'
        WHEN b IS NOT NULL THEN 'B'
        WHEN m IS NOT NULL THEN 'M'
        WHEN l IS NOT NULL THEN 'L'
    END AS tag,
    CASE
        WHEN tag IN ('SS', 'NS', 'BS')
            THEN coalesce(array_to_string(list_sort(list_distinct(coalesce(ss, ns, [hex(x) FOR x IN bs]))), ','), '')
        WHEN tag <> 'NULL' THEN coalesce(s, n, bool_flag::VARCHAR, hex(b), m, l)
    END AS value_text
FROM (
    SELECT scan_row_id, (generate_subscripts(attrs, 1) - 1)::INT AS attr_pos, unnest(attrs, max_depth := 2)
    FROM scanned_items
)
