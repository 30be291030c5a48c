"""DuckDB reference queries for the daily streams' results after all logs are processed."""

from __future__ import annotations

from tallywick.plans import kpis_sql, loads_sql
from tallywick.plans.shared_sql import FEED_KPI_AGGREGATES

STREAM_FEED_DAILY_KPIS = f"""
    SELECT ts::DATE AS day, {FEED_KPI_AGGREGATES} FROM feed_actions WHERE ts IS NOT NULL GROUP BY day"""

STREAM_AUDIENCE_OVERLAP = kpis_sql.audience_overlap("ts IS NOT NULL")

STREAM_TOP_POSTS = f"""
    SELECT * FROM ({kpis_sql.post_ranking("ts IS NOT NULL")}) WHERE position <= 20"""

STREAM_DAILY_REPORT = loads_sql.report_slices("ts IS NOT NULL")
