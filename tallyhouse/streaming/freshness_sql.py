"""DuckDB reference query that computes the freshness stream's expected output from the raw tables."""

from tallyhouse.plans.quality_sql import status_sql

STREAM_FRESHNESS_OUTAGES_SQL = f"""
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       {status_sql("gap_start", "gap_end")} AS status
FROM (SELECT lag(load_dt) OVER (ORDER BY load_dt) AS gap_start, load_dt AS gap_end FROM dim_product)
WHERE gap_start + INTERVAL 12 HOURS < gap_end
"""
