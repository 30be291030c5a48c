"""DuckDB reference query for the daily counts of the deduplicated feed."""

from __future__ import annotations

from tallywick.plans.shared_sql import LIKES, VIEWS

STREAM_FEED_DEDUP = f"""
    SELECT ts::DATE AS day, count(*) AS n_events, {VIEWS} AS n_views, {LIKES} AS n_likes
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM feed_actions WHERE ts IS NOT NULL)
    GROUP BY day"""
