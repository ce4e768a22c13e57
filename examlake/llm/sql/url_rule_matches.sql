WITH rules(verdict, name, start) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT row_number() OVER () AS serial, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, name || start AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || name) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY serial ORDER BY length(name || start) DESC) = 1
