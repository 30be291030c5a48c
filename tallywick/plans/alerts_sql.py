"""DuckDB SQL for the 15-minute slot metrics and their alerts."""

from __future__ import annotations

from tallywick.plans.shared_sql import LIKES, SLOT, VIEWS, percent

_FEED_METRICS = (
    f"count(DISTINCT user_id) AS n_users, {VIEWS} AS n_views, {LIKES} AS n_likes"
)
_METRICS = "'n_users', 'n_views', 'n_likes', 'n_senders', 'n_receivers', 'n_messages'"
_CHECKED_SLOT = "TIMESTAMP '2024-01-30 12:00:00'"
_BASELINE_DAYS_FILTER = "ts::DATE BETWEEN DATE '2024-01-11' AND DATE '2024-01-30'"
_BASELINE_SLOTS_FILTER = (
    f"{_BASELINE_DAYS_FILTER} AND hour(ts) = 12 AND minute(ts) < 15"
)

# Baseline statistics aggregated over the ``past`` column.
_BASELINE_AGGREGATES = """
    count(past) AS n, sum(past) AS total, sum(past::HUGEINT * past) AS squares,
    avg(past) AS mean, stddev_samp(past) AS std"""


def _exceeds_threshold(sigma_tenths: int | str) -> str:
    return f"""(100 * (n * value - total) * (n * value - total) * (n - 1)
        > {sigma_tenths} * {sigma_tenths} * n * (n * squares - total * total))"""


_ALERT_LEVEL = f"""
    CASE WHEN {_exceeds_threshold(10)} THEN if(n * value > total, 'surge', 'drop')
         WHEN {_exceeds_threshold(2)} THEN 'minor' ELSE 'ok' END"""


def slot_metrics(where: str, joined: str = "", keys: str = "slot") -> str:
    """Return SQL that aggregates the six metrics by ``keys``, filtering each log by ``where``."""
    return f"""
        SELECT * FROM (
            SELECT {keys}, {_FEED_METRICS}
            FROM (SELECT *, {SLOT} AS slot FROM feed_actions) {joined}
            WHERE {where} GROUP BY ALL)
        FULL JOIN (
            SELECT {keys}, count(DISTINCT user_id) AS n_senders,
                   count(DISTINCT receiver_id) AS n_receivers, count(user_id) AS n_messages
            FROM (SELECT *, {SLOT} AS slot FROM message_actions) {joined}
            WHERE {where} GROUP BY ALL)
        USING ({keys})"""


def _unpivot_metrics(wide_sql: str) -> str:
    return f"SELECT * FROM ({wide_sql}) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('^n_')))"


def backtest(where: str) -> str:
    """Return SQL that scores every slot against its baseline, filtering each log by ``where``."""
    return f"""
        WITH history AS ({_unpivot_metrics(slot_metrics(where))}),
        covered AS (
            SELECT slot + to_days(unnest(range(20))) AS slot, metric, value AS past FROM history)
        SELECT slot, metric, value, mean, std,
               value / nullif(mean, 0) - 1 AS diff, {_ALERT_LEVEL} AS level
        FROM history JOIN (SELECT slot, metric, {_BASELINE_AGGREGATES} FROM covered GROUP BY ALL)
        USING (slot, metric)"""


_NOON_HISTORY = _unpivot_metrics(slot_metrics(_BASELINE_SLOTS_FILTER))

_NOON_SCORES = f"""
    SELECT *, value / nullif(mean, 0) - 1 AS diff, {_ALERT_LEVEL} AS level
    FROM (SELECT metric, max(past) FILTER (slot = {_CHECKED_SLOT}) AS value, {_BASELINE_AGGREGATES}
          FROM (SELECT unnest([{_METRICS}]) AS metric)
          LEFT JOIN (SELECT slot, metric, value AS past FROM ({_NOON_HISTORY})) USING (metric)
          GROUP BY metric)"""

ANOMALY_ALERT_RUN = f"""
    SELECT metric, value, mean, std, diff, level,
           level != 'ok' AS is_alarm, level IN ('surge', 'drop') AS is_chart
    FROM ({_NOON_SCORES})"""

ALERT_MESSAGES = f"""
    SELECT metric, level, {percent("n * value - total", "total", 2)} AS deviation,
           if(level = 'minor',
              'Minor deviation: ' || metric || ' is ' || deviation
                  || ' off its mean for this time of day. ',
              '<b>Alert:</b> ' || metric || if(level = 'surge', ' surged', ' dropped') || ' by '
                  || deviation || ' against recent days. Look now: '
           ) || 'https://dashboard.example/alerts' AS text
    FROM ({_NOON_SCORES}) WHERE level != 'ok'"""

ALERT_CHART_SERIES = f"""
    SELECT metric, '12:00' AS hm, slot::DATE AS day, value FROM ({_NOON_HISTORY})
    WHERE metric IN (SELECT metric FROM ({ANOMALY_ALERT_RUN}) WHERE is_chart)"""

SAME_SLOT_METRICS = f"""
    SELECT slot::DATE AS day, slot, '12:00' AS hm, (DATE '2024-01-30' - day)::INT AS days_ago,
           row_number() OVER (ORDER BY slot DESC)::INT AS position, * EXCLUDE (slot)
    FROM ({slot_metrics(_BASELINE_SLOTS_FILTER)})"""

_SEGMENT_METRICS = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS variable, coalesce({dimension}, 'unknown') AS segment,
               {SLOT} AS slot, {_FEED_METRICS}
        FROM feed_actions WHERE {_BASELINE_SLOTS_FILTER} GROUP BY 1, 2, 3"""
    for dimension in ("os", "source", "country")
)

SEGMENT_ALERTS = f"""
    SELECT variable, segment, metric, value, n::INT AS n_days, mean, std, {_ALERT_LEVEL} AS level
    FROM (SELECT variable, segment, metric, max(past) FILTER (slot = {_CHECKED_SLOT}) AS value, {_BASELINE_AGGREGATES}
          FROM (SELECT * RENAME (value AS past) FROM ({_unpivot_metrics(_SEGMENT_METRICS)}))
          GROUP BY ALL)"""

SLOT_METRIC_HISTORY = f"""
    SELECT * FROM ({_unpivot_metrics(slot_metrics("ts IS NOT NULL"))}) WHERE value IS NOT NULL"""

ALERT_BACKTEST = backtest("ts IS NOT NULL")

ALERT_INCIDENTS = f"""
    SELECT metric, level, min(slot) AS started_at, max(slot) + INTERVAL 15 MINUTE AS ended_at,
           count(*) AS n_slots, sum(value) / sum(mean) - 1 AS diff
    FROM (SELECT *, row_number() OVER (PARTITION BY metric, level ORDER BY slot) AS place
          FROM ({ALERT_BACKTEST}) WHERE level IN ('surge', 'drop'))
    GROUP BY metric, level, slot - to_minutes(15 * place)"""

ALERT_THRESHOLD_SWEEP = f"""
    WITH history AS ({SLOT_METRIC_HISTORY}),
    covered AS (
        SELECT slot + to_days(unnest(range(20))) AS slot, metric, value AS past FROM history),
    scored AS (
        SELECT * FROM history JOIN (SELECT slot, metric, {_BASELINE_AGGREGATES} FROM covered GROUP BY ALL)
        USING (slot, metric) WHERE n >= 2),
    trials AS (
        SELECT metric, unnest([1, 2, 3, 10, 20, 30]) AS sigma_tenths
        FROM (SELECT unnest([{_METRICS}]) AS metric))
    SELECT metric, sigma_tenths, count(value) AS n_scored,
           count(*) FILTER ({_exceeds_threshold("sigma_tenths")} AND n * value > total) AS n_above,
           count(*) FILTER ({_exceeds_threshold("sigma_tenths")} AND n * value < total) AS n_below,
           (n_above + n_below) / nullif(n_scored, 0) AS alarm_share
    FROM trials LEFT JOIN scored USING (metric) GROUP BY metric, sigma_tenths"""

_ALL_SLOTS = f"""
    SELECT * FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-31', INTERVAL 15 MINUTE) s(slot)
    LEFT JOIN ({slot_metrics("ts IS NOT NULL")}) USING (slot)"""

OUTAGE_ALERTS = f"""
    WITH history AS (
        SELECT slot, metric, coalesce(h.value, 0) AS value, h.value IS NULL AS silent
        FROM ({_unpivot_metrics(_ALL_SLOTS)}) h),
    covered AS (
        SELECT slot + to_days(unnest(range(1, 20))) AS slot, metric, value AS past FROM history)
    SELECT slot, metric, value, mean, std, silent
    FROM history JOIN (SELECT slot, metric, {_BASELINE_AGGREGATES} FROM covered GROUP BY ALL)
    USING (slot, metric)
    WHERE slot >= TIMESTAMP '2024-01-20' AND {_exceeds_threshold(10)} AND n * value < total"""

# Cross join each row with the 20 checks whose baseline window includes its slot.
_METRICS_AT_CHECK_TIME = slot_metrics(
    where="loaded_at <= slot + to_days(days_later) + INTERVAL 20 MINUTE",
    joined=", range(20) checks(days_later)",
    keys="slot, days_later",
)

LATE_DATA_ALERT_AUDIT = f"""
    WITH seen AS (
        SELECT slot + to_days(days_later) AS slot, days_later, metric, value AS past
        FROM ({_unpivot_metrics(_METRICS_AT_CHECK_TIME)})),
    checks AS (
        SELECT slot, metric, value AS value_then, {_ALERT_LEVEL} AS level_then
        FROM (SELECT slot, metric, max(past) FILTER (days_later = 0) AS value, {_BASELINE_AGGREGATES}
              FROM seen GROUP BY ALL))
    SELECT slot, metric, value_then, value AS value_now,
           coalesce(checks.level_then, 'ok') AS level_then, level AS level_now
    FROM ({ALERT_BACKTEST}) LEFT JOIN checks USING (slot, metric)
    WHERE coalesce(checks.level_then, 'ok') != level"""

CLIPPED_ALERT_BASELINE = f"""
    WITH RECURSIVE passes AS (
        SELECT metric, strftime(slot, '%H:%M') AS hm, count(*)::INT AS n_days, 0 AS rounds,
               list(value) AS kept
        FROM ({_unpivot_metrics(slot_metrics(_BASELINE_DAYS_FILTER))}) WHERE value IS NOT NULL GROUP BY metric, hm
        UNION ALL
        SELECT metric, hm, n_days, rounds + 1,
               [value FOR value IN kept IF NOT {_exceeds_threshold(30)}] AS remaining
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS total,
                     list_sum([past * past FOR past IN kept]) AS squares FROM passes)
        WHERE len(remaining) < n)
    SELECT metric, hm, n_days, len(kept)::INT AS n_kept, rounds,
           list_avg(kept) AS mean, list_stddev_samp(kept) AS std
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY metric, hm)"""
