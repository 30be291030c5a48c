"""DuckDB SQL equivalents of the experiment metric, summary and histogram jobs."""

from __future__ import annotations

from tallywick.plans.shared_sql import (
    CTR,
    EXPERIMENT_WEEK,
    LIKES,
    POOLED_CTR,
    UNITS,
    VIEWS,
    bucket,
)

_BUCKET = bucket("'exp_mess_1'", 100)

_SUMMARY_AGGREGATES = """
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max"""

_BIN_INDEX = (
    "if(max = min, 0, least(floor(bins * (value - min) / (max - min)), bins - 1))"
)
_ALL_BINS = "unnest(range(if(max = min, 1, bins)))::INT AS bin"
_BIN_EDGES = (
    "min + bin * (max - min) / bins AS lo, min + (bin + 1) * (max - min) / bins AS hi"
)

USER_CTR = UNITS

USER_CTR_PROFILE = f"""
    SELECT user_id, exp_group, country, os, source, age, gender,
           {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr
    FROM feed_actions WHERE {EXPERIMENT_WEEK} AND user_id IS NOT NULL AND exp_group = 2
    GROUP BY ALL"""

HASH_BUCKET = f"""
    SELECT user_id, {_BUCKET} AS bucket
    FROM (SELECT user_id FROM feed_actions UNION SELECT user_id FROM message_actions
          UNION SELECT receiver_id FROM message_actions)
    WHERE user_id IS NOT NULL"""

SMOOTHED_CTR = f"""
    WITH units AS ({UNITS})
    SELECT *, (likes + 5 * global_ctr) / (views + 5) AS smoothed_ctr
    FROM units JOIN (SELECT exp_group, {POOLED_CTR} AS global_ctr FROM units GROUP BY exp_group)
    USING (exp_group)"""

LINEARIZED_LIKES = f"""
    WITH units AS ({UNITS})
    SELECT *, likes - control_ctr * views AS linearized_likes
    FROM (SELECT * EXCLUDE (ctr),
                 (SELECT {POOLED_CTR} FROM units WHERE exp_group = 1) AS control_ctr
          FROM units WHERE exp_group IN (1, 2))"""

BUCKET_CTR = f"""
    SELECT exp_group, {_BUCKET} AS bucket, count(*) AS n_units,
           sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views, {POOLED_CTR} AS ctr
    FROM ({UNITS}) GROUP BY 1, 2"""

ARM_CTR_SUMMARY = f"""
    SELECT exp_group,
           CASE exp_group WHEN 1 THEN 'control' WHEN 2 THEN 'test' ELSE exp_group::TEXT END AS arm,
           count(*) AS n_units, {_SUMMARY_AGGREGATES}, count(*) FILTER (value = 0) AS n_zero,
           count(*) FILTER (value = 1) AS n_one, {POOLED_CTR} AS global_ctr
    FROM (SELECT *, ctr AS value FROM ({UNITS})) GROUP BY exp_group"""


def _smoothed_statistics(group: int, alias: str) -> str:
    return f"""
        SELECT unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
               unnest([n, mean, std, min, q25, q50, q75, max]) AS {alias}
        FROM (SELECT {_SUMMARY_AGGREGATES}
              FROM (SELECT smoothed_ctr AS value FROM ({SMOOTHED_CTR})
                    WHERE exp_group = {group}))"""


SMOOTHED_CTR_SUMMARY = f"""
    SELECT * FROM ({_smoothed_statistics(1, "control")})
    JOIN ({_smoothed_statistics(2, "test")}) USING (statistic)"""

METRIC_HISTOGRAM_FIXED = f"""
    WITH units AS (
        SELECT *, if(exp_group IN (1, 2), 1, 0) AS control FROM ({UNITS})
        WHERE exp_group BETWEEN 0 AND 3),
    rates AS (SELECT exp_group AS control, {POOLED_CTR} AS rate FROM units GROUP BY exp_group),
    samples AS (
        SELECT * FROM (
            SELECT exp_group, if(control = 1, 70, 100) AS bins,
                   unnest(['ctr', 'linearized']) AS metric,
                   unnest([ctr, likes - rate * views]) AS value
            FROM units LEFT JOIN rates USING (control))
        WHERE value IS NOT NULL),
    layout AS (
        SELECT *, {_ALL_BINS}
        FROM (SELECT exp_group, metric, bins, min(value) AS min, max(value) AS max
              FROM samples GROUP BY ALL))
    SELECT exp_group, metric, bin, {_BIN_EDGES}, count(*) FILTER (bin = {_BIN_INDEX}) AS n
    FROM layout JOIN samples USING (exp_group, metric, bins) GROUP BY 1, 2, 3, 4, 5"""

CTR_HISTOGRAM_AUTO = f"""
    WITH samples AS (
        SELECT exp_group, ctr AS value FROM ({UNITS})
        WHERE exp_group IN (1, 2) AND ctr IS NOT NULL),
    sized AS (
        SELECT min, max,
               if(q75 = q25, 'infinity', (max - min) * cbrt(n) / (2 * (q75 - q25))) AS by_spread,
               ceil(greatest(least(by_spread, 2 * sqrt(n)), log2(n) + 1))::INT AS bins
        FROM (SELECT {_SUMMARY_AGGREGATES} FROM samples) WHERE n > 0)
    SELECT bin, {_BIN_EDGES},
           count(*) FILTER (bin = {_BIN_INDEX} AND exp_group = 1) AS n_control,
           count(*) FILTER (bin = {_BIN_INDEX} AND exp_group = 2) AS n_test
    FROM (SELECT *, {_ALL_BINS} FROM sized), samples GROUP BY 1, 2, 3"""

_COHORTS = f"SELECT *, coalesce(ctr > 0.2, false) AS is_high FROM ({USER_CTR_PROFILE})"

_COHORT_STATISTICS = {
    "profiles": "count(*)",
    **{name: f"avg({name})" for name in ("likes", "views", "ctr", "age", "gender")},
}

CTR_COHORT_ANALYSIS = " UNION ALL ".join(
    f"""SELECT '{name}' AS statistic, ({agg_expr} FILTER (NOT is_high))::DOUBLE AS low_ctr,
               ({agg_expr} FILTER (is_high))::DOUBLE AS high_ctr FROM ({_COHORTS})"""
    for name, agg_expr in _COHORT_STATISTICS.items()
)

COHORT_CROSSTAB = f"""
    SELECT variable, coalesce(label, 'unknown') AS value, is_total,
           count(*) FILTER (NOT is_high) AS low_ctr, count(*) FILTER (is_high) AS high_ctr,
           count(*) AS total
    FROM (SELECT is_high,
                 unnest(['os', 'source', 'country', 'os', 'source', 'country']) AS variable,
                 unnest([os, source, country, 'All', 'All', 'All']) AS label,
                 unnest([false, false, false, true, true, true]) AS is_total
          FROM ({_COHORTS}))
    GROUP BY 1, 2, 3"""

COHORT_POST_MIX_ANALYSIS = f"""
    WITH week AS (FROM feed_actions WHERE {EXPERIMENT_WEEK} AND user_id IS NOT NULL),
    overall AS (SELECT {CTR} AS g FROM week WHERE exp_group = 1),
    posts AS (
        SELECT post_id, ({LIKES} + 5 * g) / ({VIEWS} + 5) AS usual
        FROM week, overall WHERE exp_group = 1 GROUP BY post_id, g),
    shown AS (
        SELECT post_id, action,
               if({LIKES} OVER profile / nullif({VIEWS} OVER profile, 0) > 0.2,
                  'high_ctr', 'low_ctr') AS cohort
        FROM week WHERE exp_group = 2
        WINDOW profile AS (PARTITION BY user_id, country, os, source, age, gender))
    SELECT cohort, {VIEWS} AS views, {LIKES} AS likes,
           count(DISTINCT post_id) FILTER (action = 'view') AS n_posts, {CTR} AS ctr,
           avg(coalesce(usual, g)) FILTER (action = 'view') AS expected_ctr,
           expected_ctr / nullif(g, 0) AS mix_ratio, ctr / nullif(expected_ctr, 0) AS response_ratio
    FROM (SELECT g, unnest(['low_ctr', 'high_ctr']) AS cohort FROM overall)
    LEFT JOIN shown USING (cohort) LEFT JOIN posts USING (post_id)
    GROUP BY cohort, g"""
