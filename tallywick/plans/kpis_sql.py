"""DuckDB SQL equivalents of the daily KPI jobs."""

from __future__ import annotations

from tallywick.plans.shared_sql import (
    EXPERIMENT_WEEK,
    FEED_KPI_AGGREGATES,
    LAST_TWO_WEEKS,
    LIKES,
    VIEWS,
    YESTERDAY,
)

_ACTIVITY_EVENTS = """
    SELECT user_id, ts, ts::DATE AS day, service
    FROM (SELECT user_id, ts, 'feed' AS service FROM feed_actions
          UNION ALL SELECT user_id, ts, 'messenger' FROM message_actions)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL"""


def user_types(where: str) -> str:
    """Build a query that classifies users by services used per day, filtered by ``where``."""
    return f"""
        SELECT user_id, day,
               if(count(DISTINCT service) = 2, 'both', min(service) || ' only') AS user_type
        FROM ({_ACTIVITY_EVENTS}) WHERE {where} GROUP BY user_id, day"""


def audience_overlap(where: str) -> str:
    """Build a query that counts daily active users by user type, filtered by ``where``."""
    return f"""
        SELECT day, count(*) FILTER (user_type = 'feed only') AS feed_only,
               count(*) FILTER (user_type = 'messenger only') AS messenger_only,
               count(*) FILTER (user_type = 'both') AS both_services, count(*) AS total_dau
        FROM ({user_types(where)}) GROUP BY day"""


def post_ranking(where: str) -> str:
    """Build a query that ranks all posts by views within each day, filtered by ``where``."""
    return f"""
        SELECT day,
               row_number() OVER (PARTITION BY day ORDER BY n_views DESC, post_id)::INT AS position,
               post_id, n_views, n_likes
        FROM (SELECT ts::DATE AS day, post_id, {VIEWS} AS n_views, {LIKES} AS n_likes
              FROM feed_actions WHERE {where} AND post_id IS NOT NULL GROUP BY ALL)"""


FEED_DAILY_KPIS = f"""
    SELECT ts::DATE AS day, {FEED_KPI_AGGREGATES} FROM feed_actions WHERE {LAST_TWO_WEEKS} GROUP BY day"""

FEED_WEEK_OVER_WEEK = f"""
    WITH series AS (SELECT *, row_number() OVER (ORDER BY day DESC) AS age FROM ({FEED_DAILY_KPIS}))
    SELECT now.* EXCLUDE (age), old.n_users AS n_users_prev_week, old.n_views AS n_views_prev_week,
           old.n_likes AS n_likes_prev_week, old.ctr AS ctr_prev_week
    FROM series now LEFT JOIN series old ON old.age = now.age + 7
    WHERE now.age <= 7"""

COUNTRY_WEEK_OVER_WEEK = f"""
    WITH series AS (
        SELECT ts::DATE AS day, coalesce(country, 'unknown') AS country, {FEED_KPI_AGGREGATES}
        FROM feed_actions WHERE ts IS NOT NULL GROUP BY 1, 2)
    SELECT now.*, old.n_users AS n_users_prev_week, old.n_views AS n_views_prev_week,
           old.n_likes AS n_likes_prev_week, old.ctr AS ctr_prev_week,
           now.n_users / nullif(old.n_users, 0) - 1 AS users_change
    FROM series now LEFT JOIN series old ON old.country = now.country AND old.day = now.day - 7"""

FEED_KPI_CUBE = f"""
    WITH labelled AS (
        SELECT ts::DATE AS day, user_id, action, coalesce(os, 'unknown') AS o,
               coalesce(source, 'unknown') AS s, coalesce(country, 'unknown') AS c
        FROM feed_actions WHERE ts IS NOT NULL),
    cells AS (SELECT day, o, s, c, {FEED_KPI_AGGREGATES} FROM labelled GROUP BY day, CUBE (o, s, c))
    SELECT day,
           coalesce(nullif(concat_ws('+', if(o IS NULL, NULL, 'os'), if(s IS NULL, NULL, 'source'),
                                     if(c IS NULL, NULL, 'country')), ''), 'total') AS split_by,
           coalesce(o, 'All') AS os, coalesce(s, 'All') AS source, coalesce(c, 'All') AS country,
           n_users, n_views, n_likes, ctr
    FROM cells"""

PARAMETERISED_FEED_QUERY = f"""
    SELECT ts::DATE AS day, country, {FEED_KPI_AGGREGATES}
    FROM feed_actions WHERE {LAST_TWO_WEEKS} AND country IN ('Veldoria', 'Côte d''Ambrel')
    GROUP BY day, country"""

POST_DAILY_STATS = f"SELECT post_id, n_views, n_likes FROM ({post_ranking(YESTERDAY)})"

TOP_POSTS = (
    f"SELECT * EXCLUDE (day) FROM ({post_ranking(YESTERDAY)}) WHERE position <= 20"
)

TOP_POSTS_BY_DAY_AND_COUNTRY = f"""
    WITH stats AS (
        SELECT ts::DATE AS day, coalesce(country, 'unknown') AS country, post_id,
               {VIEWS} AS n_views, {LIKES} AS n_likes,
               count(DISTINCT user_id) FILTER (action = 'view') AS n_viewers
        FROM feed_actions WHERE ts IS NOT NULL AND post_id IS NOT NULL GROUP BY 1, 2, 3)
    SELECT day, country, row_number() OVER ranking::INT AS position, * EXCLUDE (day, country)
    FROM stats WHERE n_views > 0
    WINDOW ranking AS (PARTITION BY day, country ORDER BY n_views DESC, post_id)
    QUALIFY position <= 20"""

MESSENGER_DAILY_KPIS = f"""
    SELECT ts::DATE AS day, count(*) AS n_messages, count(DISTINCT user_id) AS n_users
    FROM message_actions WHERE {LAST_TWO_WEEKS} GROUP BY day"""

USER_DAY_SEGMENTS = user_types(LAST_TWO_WEEKS)

AUDIENCE_OVERLAP = audience_overlap(LAST_TWO_WEEKS)

ROLLING_ACTIVE_USERS = f"""
    WITH active AS (
        SELECT DISTINCT user_id, day, unnest([service, 'app']) AS service FROM ({_ACTIVITY_EVENTS})),
    wanted AS (SELECT DISTINCT day, unnest(['feed', 'messenger', 'app']) AS service FROM active)
    SELECT w.day, w.service, count(DISTINCT user_id) FILTER (a.day = w.day) AS users_1d,
           count(DISTINCT user_id) FILTER (a.day > w.day - 7) AS users_7d,
           count(DISTINCT user_id) AS users_28d
    FROM wanted w LEFT JOIN active a ON a.service = w.service AND a.day BETWEEN w.day - 27 AND w.day
    GROUP BY w.day, w.service"""

DISTINCT_USERS = f"""
    SELECT DISTINCT user_id FROM feed_actions WHERE {EXPERIMENT_WEEK} AND user_id IS NOT NULL"""

RETENTION_COHORTS = """
    WITH active AS (
        SELECT DISTINCT unnest([log, 'app']) AS service, user_id, ts::DATE AS day
        FROM (SELECT 'feed' AS log, user_id, ts FROM feed_actions
              UNION ALL SELECT 'messenger', user_id, ts FROM message_actions)
        WHERE user_id IS NOT NULL AND ts IS NOT NULL),
    origins AS (
        SELECT user_id, first(source ORDER BY ts, source) AS origin FROM feed_actions
        WHERE ts IS NOT NULL AND source IS NOT NULL GROUP BY user_id),
    members AS (
        SELECT service, user_id, coalesce(origin, 'unknown') AS source, min(day) AS cohort_day
        FROM active LEFT JOIN origins USING (user_id) GROUP BY ALL),
    sizes AS (SELECT service, source, cohort_day, count(*) AS cohort_size FROM members GROUP BY ALL)
    SELECT service, source, cohort_day, (day - cohort_day)::INT AS days_since, cohort_size,
           count(*) AS n_active, count(*) / cohort_size AS retention
    FROM active JOIN members USING (service, user_id) JOIN sizes USING (service, source, cohort_day)
    GROUP BY 1, 2, 3, 4, 5"""
