"""DuckDB SQL equivalents of the nightly rollup and table load jobs."""

from __future__ import annotations

from tallywick.plans.shared_sql import CTR, LIKES, VIEWS, YESTERDAY


def _feed_activity(where: str) -> str:
    return f"""
        SELECT ts::DATE AS day, user_id, if(gender = 0, 'male', 'female') AS gender,
               CASE WHEN age < 25 THEN '25-' WHEN age < 35 THEN '25-35' ELSE '35+' END AS age,
               coalesce(os, 'unknown') AS os, {VIEWS} AS views, {LIKES} AS likes
        FROM feed_actions WHERE {where} AND user_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5"""


def _message_activity(where: str) -> str:
    def count_by(user_col: str) -> str:
        return f"""
            SELECT ts::DATE AS day, {user_col} AS user_id, count(*) AS n
            FROM message_actions WHERE {where} AND {user_col} IS NOT NULL GROUP BY 1, 2"""

    return f"""
        SELECT day, user_id, coalesce(sent.n, 0) AS messages_sent,
               coalesce(received.n, 0) AS messages_received
        FROM ({count_by("user_id")}) sent FULL JOIN ({count_by("receiver_id")}) received
        USING (day, user_id)"""


def report_slices(where: str, join: str = "INNER") -> str:
    """Build a query for the report table's rows, with both logs filtered by ``where``."""
    count_cols = ("views", "likes", "messages_sent", "messages_received")
    sum_exprs = ", ".join(
        f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in count_cols
    )
    return f"""
        SELECT day + 1 AS date, variable, coalesce(label, 'unknown') AS value, {sum_exprs}
        FROM (SELECT *, unnest(['gender', 'age', 'os']) AS variable,
                     unnest([gender, age, os]) AS label
              FROM ({_feed_activity(where)}) {join} JOIN ({_message_activity(where)})
              USING (day, user_id))
        GROUP BY 1, 2, 3"""


FEED_USER_ACTIVITY = f"SELECT * EXCLUDE (day) FROM ({_feed_activity(YESTERDAY)})"

MESSAGE_USER_ACTIVITY = f"SELECT * EXCLUDE (day) FROM ({_message_activity(YESTERDAY)})"

USER_ACTIVITY = f"""
    SELECT * FROM ({FEED_USER_ACTIVITY}) JOIN ({MESSAGE_USER_ACTIVITY}) USING (user_id)"""

DIMENSION_SLICES = report_slices(YESTERDAY)

DIMENSION_SLICES_ALL_USERS = report_slices(YESTERDAY, join="FULL")

DAILY_REPORT_LOAD = f"""
    SELECT * FROM daily_report WHERE date != DATE '2024-01-30' UNION ALL {DIMENSION_SLICES}"""

DAILY_REPORT_APPEND = f"SELECT * FROM daily_report UNION ALL {DIMENSION_SLICES}"

DAILY_REPORT_BACKFILL = report_slices("ts IS NOT NULL")

DAILY_REPORT_LATE_RESTATE = f"""
    WITH first_loads AS ({report_slices("loaded_at <= ts::DATE + INTERVAL 47 HOUR")}),
    differing AS (({DAILY_REPORT_BACKFILL}) EXCEPT FROM first_loads)
    SELECT date, variable, value, if(first_loads.views IS NULL, 'insert', 'update') AS change,
           differing.* EXCLUDE (date, variable, value)
    FROM differing LEFT JOIN first_loads USING (date, variable, value)"""

USER_TOTALS_UPSERT = f"""
    SELECT user_id, exp_group, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr,
           min(ts) AS first_ts, max(ts) AS last_ts, 1 AS n_batches
    FROM feed_actions WHERE user_id IS NOT NULL AND exp_group IS NOT NULL
    GROUP BY user_id, exp_group"""
