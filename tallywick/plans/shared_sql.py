"""Fragments of DuckDB SQL that several cross-checks share.

The cross-checks take the most literal route to each result, such as forming every pair for a
rank test, so that they have no shortcut in common with the jobs. They suit small tables only.
"""

from __future__ import annotations

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
CTR = f"{LIKES} / nullif({VIEWS}, 0)"
POOLED_CTR = "sum(likes) / nullif(sum(views), 0)"
FEED_KPI_AGGREGATES = f"""
    count(DISTINCT user_id) AS n_users, {VIEWS} AS n_views, {LIKES} AS n_likes, {CTR} AS ctr"""

YESTERDAY = "ts::DATE = DATE '2024-01-29'"
LAST_TWO_WEEKS = "ts::DATE BETWEEN DATE '2024-01-16' AND DATE '2024-01-29'"
UNTREATED_WEEK = "ts::DATE BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'"
EXPERIMENT_WEEK = "ts::DATE BETWEEN DATE '2024-01-15' AND DATE '2024-01-21'"

SLOT = "time_bucket(INTERVAL 15 MINUTE, ts)"

UNITS = f"""
    SELECT user_id, exp_group, {LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr
    FROM feed_actions
    WHERE {EXPERIMENT_WEEK} AND user_id IS NOT NULL AND exp_group IS NOT NULL
    GROUP BY user_id, exp_group"""

CONFIGURED_EXPERIMENT_UNITS = f"""
    SELECT experiment_id, salt, is_test, user_id, {LIKES} AS likes, {VIEWS} AS views
    FROM (SELECT *, unnest([true, false]) AS is_test FROM experiments)
    JOIN feed_actions
      ON exp_group = if(is_test, test_group, control_group)
     AND ts::DATE BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
    WHERE user_id IS NOT NULL
    GROUP BY experiment_id, salt, is_test, user_id"""


def percent(part: str, whole: str, digits: int) -> str:
    """``part`` over ``whole`` as a percentage text, with exact halves rounded to even."""
    scaled = f"(({part}) * {10 ** (digits + 2)} / nullif({whole}, 0))"
    return f"printf('%.{digits}f%%', round_even({scaled}, 0)::BIGINT / {10**digits})"


def bucket(salt: str, buckets: int) -> str:
    """The salted MD5 of ``user_id`` modulo ``buckets``, one hexadecimal digit at a time."""
    digits = f"[('0x' || digit)::INT FOR digit IN string_split(md5(user_id || '-' || {salt}), '')]"
    return f"list_reduce({digits}, lambda rest, digit: (rest * 16 + digit) % {buckets})"


def normal_p_value(z: str) -> str:
    """Twice the normal tail above ``z``, at most 1."""
    return _two_tailed_probability(
        f"if({z} < 0, 0, {z})", "-pow({x}, 2) / 2 - ln(2 * pi()) / 2"
    )


def welch(samples: str, keys: str = "") -> str:
    """Welch's test over ``samples``, which has ``is_test`` and ``value``, per ``keys``."""
    sides = ", ".join(
        f"""count(value) FILTER ({where}) AS n_{side}, avg(value) FILTER ({where}) AS mean_{side},
            var_samp(value) FILTER ({where}) / n_{side}
                * (count(DISTINCT value) FILTER ({where}) > 1)::INT AS error_{side}"""
        for side, where in (("test", "is_test"), ("control", "NOT is_test"))
    )
    log_density = (
        "lgamma((df + 1) / 2) - lgamma(df / 2) - ln(df * pi()) / 2"
        " - (df + 1) / 2 * ln(1 + pow({x}, 2) / df)"
    )
    return f"""
        SELECT *, {_two_tailed_probability("abs(t)", log_density)} AS p_value
        FROM (
            SELECT *, (mean_test - mean_control) / nullif(sqrt(error_test + error_control), 0) AS t,
                   pow(error_test + error_control, 2)
                   / nullif(pow(error_test, 2) / (n_test - 1)
                            + pow(error_control, 2) / (n_control - 1), 0) AS df
            FROM (SELECT {keys and keys + ","} {sides} FROM {samples} GROUP BY {keys or "()"}))"""


def mann_whitney(samples: str, keys: str) -> str:
    """The rank test over ``samples``, which has ``is_test`` and ``value``, per ``keys``."""
    return f"""
        WITH sizes AS (
            SELECT {keys}, count(value) FILTER (is_test) AS n_test,
                   count(value) FILTER (NOT is_test) AS n_control,
                   count(value) AS n, count(DISTINCT value) AS n_distinct
            FROM {samples} GROUP BY ALL),
        pairings AS (
            SELECT {keys}, count(*) FILTER (a.value > b.value) AS wins,
                   wins + count(*) FILTER (a.value = b.value) / 2 AS u
            FROM {samples} a JOIN {samples} b USING ({keys})
            WHERE a.is_test AND NOT b.is_test GROUP BY {keys}),
        ties AS (
            SELECT {keys}, sum(c * c * c - c) AS tie_term
            FROM (SELECT {keys}, value, count(value) AS c FROM {samples} GROUP BY ALL)
            GROUP BY ALL),
        scored AS (
            SELECT {keys}, n_test, n_control, wins / nullif(n_test * n_control, 0) AS superiority,
                   coalesce(u, 0) AS u,
                   CASE WHEN least(n_test, n_control, n_distinct) >= 2 THEN
                       (abs(pairings.u - n_test * n_control / 2) - 0.5)
                       / sqrt(n_test * n_control / 12 * (n + 1 - tie_term / (n * n - n))) END AS z
            FROM sizes LEFT JOIN pairings USING ({keys}) JOIN ties USING ({keys}))
        SELECT *, {normal_p_value("z")} AS p_value FROM scored"""


def _two_tailed_probability(start: str, log_density: str) -> str:
    """Twice a density's integral from ``start`` up, by double-exponential quadrature."""
    offset = "exp(pi() / 2 * sinh(node / 32))"
    height = f"exp({log_density.format(x=f'({start} + {offset})')})"
    width = f"pi() / 64 * cosh(node / 32) * {offset}"
    return f"2 * list_sum([{width} * {height} FOR node IN range(-128, 129)])"
