"""DuckDB SQL for the exact counterparts of the approximate metrics."""

from __future__ import annotations

from tallywick.plans.kpis_sql import audience_overlap

EXACT_ACTIVE_USERS = """
    WITH active AS (
        SELECT ts::DATE AS day, coalesce(country, 'unknown') AS country, user_id
        FROM feed_actions WHERE ts IS NOT NULL AND user_id IS NOT NULL)
    SELECT d.day, d.country, count(*) FILTER (a.day = d.day) AS n_rows,
           count(DISTINCT user_id) FILTER (a.day = d.day) AS users_1d,
           count(DISTINCT user_id) AS users_7d
    FROM (SELECT DISTINCT day, country FROM active) d
    JOIN active a ON a.country = d.country AND a.day BETWEEN d.day - 6 AND d.day
    GROUP BY d.day, d.country"""

EXACT_AUDIENCE_OVERLAP = audience_overlap("ts IS NOT NULL")

EXACT_POST_VIEWS = """
    SELECT ts::DATE AS day, post_id, count(*) AS n_views,
           sum(count(*)) OVER (PARTITION BY day)::BIGINT AS day_views
    FROM feed_actions WHERE action = 'view' AND post_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY day, post_id"""
