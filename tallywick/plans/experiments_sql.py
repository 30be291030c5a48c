"""DuckDB SQL for the A/B test analyses."""

from __future__ import annotations

from tallywick.plans.shared_sql import (
    CTR,
    EXPERIMENT_WEEK,
    LIKES,
    CONFIGURED_EXPERIMENT_UNITS,
    POOLED_CTR,
    UNITS,
    UNTREATED_WEEK,
    VIEWS,
    bucket,
    mann_whitney,
    normal_p_value,
    welch,
)

_TEST_CONTROL_UNITS = (
    f"SELECT *, exp_group = 2 AS is_test FROM ({UNITS}) WHERE exp_group IN (1, 2)"
)

_TEST_CONTROL_FEED = f"""
    SELECT *, exp_group = 2 AS is_test FROM feed_actions
    WHERE {EXPERIMENT_WEEK} AND exp_group IN (1, 2) AND user_id IS NOT NULL"""

WELCH_COLUMNS = "n_test, n_control, mean_test, mean_control, t, df, p_value"


def _scorecard(units_sql: str, experiments_table: str) -> str:
    keys = "experiment_id, variant"
    return f"""
        WITH units AS ({units_sql}),
        own AS (SELECT experiment_id, is_test, {POOLED_CTR} AS own_ctr FROM units GROUP BY ALL),
        control AS (SELECT experiment_id, own_ctr AS control_ctr FROM own WHERE NOT is_test),
        samples AS (
            SELECT experiment_id, is_test, unnest(['raw', 'smoothed', 'linearized']) AS variant,
                   unnest([likes / nullif(views, 0), (likes + 5 * own_ctr) / (views + 5),
                           likes - control_ctr * views]) AS value
            FROM units JOIN own USING (experiment_id, is_test)
            LEFT JOIN control USING (experiment_id)
            UNION ALL
            SELECT experiment_id, is_test, 'bucketed', {POOLED_CTR}
            FROM units GROUP BY experiment_id, is_test, {bucket("salt", 100)}
            UNION ALL
            SELECT experiment_id, NULL, unnest(['raw', 'smoothed', 'linearized', 'bucketed']), NULL
            FROM {experiments_table})
        SELECT {keys}, 'welch' AS method, n_test, n_control, t AS statistic, p_value
        FROM ({welch("samples", keys)})
        UNION ALL
        SELECT {keys}, 'mann_whitney', n_test, n_control, if(z IS NULL, NULL, u), p_value
        FROM ({mann_whitney("samples", keys)}) WHERE variant != 'linearized'"""


_SINGLE_EXPERIMENT_SCORECARD = _scorecard(
    f"SELECT *, 0 AS experiment_id, 'exp_mess_1' AS salt FROM ({_TEST_CONTROL_UNITS})",
    "(SELECT 0 AS experiment_id)",
)

AB_TEST_ANALYSIS = f"""
    SELECT * EXCLUDE (experiment_id) FROM ({_SINGLE_EXPERIMENT_SCORECARD}) WHERE variant != 'linearized'"""

EXPERIMENT_SCORECARD = _scorecard(CONFIGURED_EXPERIMENT_UNITS, "experiments")

WELCH_TTEST = f"""
    WITH samples AS (SELECT is_test, ctr AS value FROM ({_TEST_CONTROL_UNITS}))
    SELECT {WELCH_COLUMNS} FROM ({welch("samples")})"""

MANN_WHITNEY_U = f"""
    WITH samples AS (
        SELECT 0 AS comparison, is_test, ctr AS value FROM ({_TEST_CONTROL_UNITS})
        UNION ALL SELECT 0, NULL, NULL)
    SELECT * EXCLUDE (comparison) FROM ({mann_whitney("samples", "comparison")})"""

MANN_WHITNEY_ALL_ARMS = f"""
    WITH rated AS (SELECT exp_group, ctr AS value FROM ({UNITS}) WHERE ctr IS NOT NULL),
    arms AS (SELECT DISTINCT exp_group FROM rated),
    samples AS (
        SELECT a.exp_group AS group_a, b.exp_group AS group_b,
               rated.exp_group = a.exp_group AS is_test, value
        FROM arms a JOIN arms b ON a.exp_group > b.exp_group
        JOIN rated ON rated.exp_group IN (a.exp_group, b.exp_group))
    SELECT * RENAME (n_test AS n_a, n_control AS n_b)
    FROM ({mann_whitney("samples", "group_a, group_b")})"""

LINEARIZATION_ANALYSIS = f"""
    WITH units AS ({UNITS}),
    rates AS (
        SELECT exp_group AS control_group, {POOLED_CTR} AS rate FROM units GROUP BY exp_group),
    samples AS (
        SELECT test_group, control_group, exp_group = test_group AS is_test,
               unnest(['raw', 'linearized']) AS variant,
               unnest([ctr, likes - rate * views]) AS value
        FROM (VALUES (2, 1), (3, 0)) pairs(test_group, control_group)
        LEFT JOIN rates USING (control_group)
        LEFT JOIN units ON exp_group IN (test_group, control_group))
    SELECT test_group, control_group, variant, n_test, n_control,
           mean_test - mean_control AS mean_diff, t, df, p_value
    FROM ({welch("samples", "test_group, control_group, variant")})"""

WELCH_TTEST_BY_SEGMENT = f"""
    WITH samples AS (
        SELECT variable, coalesce(label, 'unknown') AS segment, is_test, user_id, {CTR} AS value
        FROM (SELECT *, unnest(['os', 'source', 'country']) AS variable,
                     unnest([os, source, country]) AS label FROM ({_TEST_CONTROL_FEED}))
        GROUP BY 1, 2, 3, 4)
    SELECT variable, segment, {WELCH_COLUMNS} FROM ({welch("samples", "variable, segment")})"""

EXPERIMENT_DAILY_TREND = f"""
    WITH units AS (
        SELECT day, is_test, user_id, {LIKES} AS likes, {VIEWS} AS views
        FROM (SELECT DATE '2024-01-15' + unnest(range(7))::INT AS day)
        LEFT JOIN ({_TEST_CONTROL_FEED}) ON ts::DATE <= day GROUP BY ALL),
    days AS (
        SELECT day, count(*) FILTER (is_test) AS n_test, count(*) FILTER (NOT is_test) AS n_control,
               sum(likes * is_test::INT) / nullif(sum(views * is_test::INT), 0) AS ctr_test,
               sum(likes * (NOT is_test)::INT) / nullif(sum(views * (NOT is_test)::INT), 0)
                   AS ctr_control
        FROM units GROUP BY day),
    samples AS (
        SELECT day, is_test, likes - ctr_control * views AS value FROM units JOIN days USING (day))
    SELECT days.*, t, df, p_value FROM days JOIN ({welch("samples", "day")}) USING (day)"""

PRE_PERIOD_ADJUSTED_TEST = f"""
    WITH earlier AS (
        SELECT user_id, {CTR} AS x FROM feed_actions WHERE {UNTREATED_WEEK} GROUP BY user_id),
    kept AS (
        SELECT * FROM ({_TEST_CONTROL_UNITS}) LEFT JOIN earlier USING (user_id) WHERE ctr IS NOT NULL),
    fit AS (
        SELECT unnest(['raw', 'adjusted']) AS variant, unnest([0, slope]) AS theta, mean_x
        FROM (SELECT if(count(DISTINCT x) > 1, regr_slope(ctr, x), 0) AS slope, avg(x) AS mean_x
              FROM kept)),
    samples AS (
        SELECT variant, theta, is_test, coalesce(ctr - theta * (x - mean_x), ctr) AS value
        FROM fit LEFT JOIN kept ON true)
    SELECT variant, n_test, n_control, theta, t, df, p_value
    FROM ({welch("samples", "variant, theta")})"""

MESSENGER_GUARDRAIL_TEST = f"""
    WITH week AS (SELECT * FROM message_actions WHERE {EXPERIMENT_WEEK}),
    usage AS (
        SELECT is_test, (SELECT count(*) FROM week WHERE week.user_id = u.user_id) AS sent,
               (SELECT count(*) FROM week WHERE receiver_id = u.user_id) AS received
        FROM (SELECT DISTINCT user_id, is_test FROM ({_TEST_CONTROL_FEED})) u
        UNION ALL SELECT NULL, NULL, NULL),
    samples AS (
        SELECT is_test, unnest(['messages_sent', 'messages_received']) AS metric,
               unnest([sent, received]) AS value FROM usage)
    SELECT metric, {WELCH_COLUMNS} FROM ({welch("samples", "metric")})"""

EXPERIMENT_SPLIT_AUDIT = f"""
    SELECT *, {normal_p_value("abs(z)")} AS p_value
    FROM (SELECT experiment_id, count(*) FILTER (is_test) AS n_test,
                 count(*) FILTER (NOT is_test) AS n_control,
                 count(user_id) - count(DISTINCT user_id) AS n_both,
                 (n_test - n_control) / nullif(sqrt(n_test + n_control - 2 * n_both), 0) AS z
          FROM experiments LEFT JOIN ({CONFIGURED_EXPERIMENT_UNITS}) USING (experiment_id)
          GROUP BY experiment_id)"""

# Standard normal quantiles at 97.5% (two-sided alpha of 0.05) and 80% (power).
_MDE_Z_MULTIPLIER = 1.959963984540054 + 0.8416212335729143

MINIMUM_DETECTABLE_EFFECT = f"""
    WITH units AS (
        SELECT user_id, exp_group = 2 AS is_test, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr
        FROM feed_actions WHERE {UNTREATED_WEEK} AND exp_group IN (1, 2) AND user_id IS NOT NULL
        GROUP BY ALL),
    samples AS (
        SELECT 'raw' AS variant, is_test, ctr AS value, ctr AS scale FROM units
        UNION ALL
        SELECT 'linearized', is_test,
               likes - views * (SELECT {POOLED_CTR} FROM units WHERE NOT is_test), likes FROM units
        UNION ALL
        SELECT 'bucketed', is_test, {POOLED_CTR}, {POOLED_CTR}
        FROM units GROUP BY is_test, {bucket("'exp_mess_1'", 100)}
        UNION ALL SELECT unnest(['raw', 'linearized', 'bucketed']), NULL, NULL, NULL)
    SELECT variant, n_test, n_control, sqrt(error_test + error_control) AS standard_error,
           {_MDE_Z_MULTIPLIER} * standard_error / nullif(scale, 0) AS detectable_lift
    FROM ({welch("samples", "variant")})
    JOIN (SELECT variant, avg(scale) FILTER (is_test) AS scale FROM samples GROUP BY variant)
    USING (variant)"""

EXPERIMENT_DISTRIBUTION_SHIFT = f"""
    WITH rates AS (
        SELECT experiment_id, is_test, likes / views AS value
        FROM ({CONFIGURED_EXPERIMENT_UNITS}) WHERE views > 0),
    shares AS (
        SELECT experiment_id, x, count(*) FILTER (is_test) AS tests,
               count(*) FILTER (NOT is_test) AS controls,
               avg((value <= x)::INT) FILTER (is_test)
               - avg((value <= x)::INT) FILTER (NOT is_test) AS gap
        FROM (SELECT DISTINCT experiment_id, value AS x FROM rates) JOIN rates USING (experiment_id)
        GROUP BY experiment_id, x),
    gaps AS (
        SELECT experiment_id, coalesce(max(tests), 0) AS n_test,
               coalesce(max(controls), 0) AS n_control,
               max(gap) AS gap_down, max(-gap) AS gap_up, max(abs(gap)) AS distance
        FROM experiments LEFT JOIN shares USING (experiment_id) GROUP BY experiment_id)
    SELECT *, if(distance = 0, 1, 2 * list_sum([
               pow(-1, k - 1) * exp(-2 * pow(k * distance, 2) / (1 / n_test + 1 / n_control))
               FOR k IN range(1, 5000)])) AS p_value
    FROM gaps"""
