WITH rules (verdict, host, path) AS (
    VALUES
        ('block', 'net', '/'),
        ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
),
located AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT DISTINCT ON (page_id)
    located.*, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located
LEFT JOIN rules
    ON ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
ORDER BY length(rule) DESC
