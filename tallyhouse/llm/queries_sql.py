"""DuckDB reference queries for the SQL-expressible parts of the corpus queries, run on the same tables."""

URL_RULE_VERDICTS_SQL = """
    WITH rules (verdict, host, path) AS (VALUES
        ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
    ), urls AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
        FROM pages
    )
    SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
    FROM urls LEFT JOIN rules
      ON (urls.host = rules.host OR urls.host LIKE '%.' || rules.host) AND starts_with(urls.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1"""
