"""DuckDB reference queries that compute the staging jobs' expected output from the raw tables."""

STAGE_CUSTOMER_LOAD_SQL = """
SELECT * FROM stage_customer_feed
WHERE greatest(0, length(customerid), length(customername), length(segment), length(country), length(state)) <= 256
"""

STAGE_CUSTOMER_DRAIN_SQL = f"""
SELECT drain_no, ifnull(max(load_dt), TIMESTAMP '1900-01-01') AS max_load_dt, count(staged) AS rows_removed,
       0::BIGINT AS rows_left
FROM (VALUES (1), (2), (3), (4)) AS drains(drain_no)
LEFT JOIN (SELECT if(load_dt >= '2024-03-01', 3, 2) AS drain_no, load_dt, true AS staged
           FROM ({STAGE_CUSTOMER_LOAD_SQL})) USING (drain_no)
GROUP BY drain_no
"""

STAGE_DRAIN_ONLY_SQL = f"""
SELECT ifnull(max(load_dt), TIMESTAMP '1900-01-01') AS max_load_dt, count(*) AS rows_removed, 0::BIGINT AS rows_left,
       (SELECT count(*) FROM stage_customer_feed) - count(*) AS quarantine_rows
FROM ({STAGE_CUSTOMER_LOAD_SQL})
"""
