WITH sites (site_host, site_path, site_verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT page_id, host, path, site_host || site_path AS rule, site_verdict,
        CASE
            WHEN site_host IS NOT NULL THEN NULL
            WHEN regexp_matches(host, '(^|[.-])(adult|porn|xxx)[.-]') THEN 'adult'
            WHEN regexp_matches(host, '(^|[.-])(ads|adserver|tracker)[.-]') THEN 'advertising'
            WHEN regexp_matches(host, '(^|[.-])(bets|betting|casino|poker)[.-]') THEN 'gambling'
            WHEN regexp_matches(host, '(^|[.-])(pills|spam|warez)[.-]') THEN 'spam'
        END AS category
    FROM urls LEFT JOIN sites ON ends_with('.' || host, '.' || site_host) AND starts_with(path, site_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule,
    coalesce(site_verdict, CASE WHEN category IS NULL THEN 'allow' ELSE 'block' END) AS verdict, category
FROM ruled
