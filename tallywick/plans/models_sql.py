"""DuckDB SQL equivalent of the cohort threshold fit, iterated with a recursive CTE."""

from __future__ import annotations

from tallywick.plans.shared_sql import UNITS

_COHORT_AGGREGATES = """
    count(*) FILTER (ctr <= threshold) AS n_low, count(*) FILTER (ctr > threshold) AS n_high,
    avg(ctr) FILTER (ctr <= threshold) AS mean_low,
    avg(ctr) FILTER (ctr > threshold) AS mean_high"""

COHORT_THRESHOLD_FIT = f"""
    WITH RECURSIVE rated AS (SELECT exp_group, ctr FROM ({UNITS}) WHERE ctr IS NOT NULL),
    moves AS (
        SELECT exp_group, 0 AS step, -1::BIGINT AS previous_n_low, threshold, {_COHORT_AGGREGATES}
        FROM (SELECT *, 0.2::DOUBLE AS threshold FROM rated) GROUP BY exp_group, threshold
        UNION ALL
        SELECT exp_group, step, previous_n_low, threshold, {_COHORT_AGGREGATES}
        FROM (SELECT exp_group, step + 1 AS step, n_low AS previous_n_low,
                     (mean_low + mean_high) / 2 AS threshold
              FROM moves WHERE n_low > 0 AND n_high > 0 AND n_low != moves.previous_n_low)
        JOIN rated USING (exp_group) GROUP BY exp_group, step, previous_n_low, threshold)
    SELECT * EXCLUDE (step, previous_n_low) FROM moves
    QUALIFY step = max(step) OVER (PARTITION BY exp_group)"""
