"""DuckDB reference query for the only resampling job that does not use random sampling."""

from __future__ import annotations

from tallywick.plans.shared_sql import CTR, UNTREATED_WEEK, bucket, welch

SALTED_SPLIT_AA_CHECK = f"""
    WITH users AS (
        SELECT user_id, {CTR} AS value FROM feed_actions
        WHERE {UNTREATED_WEEK} AND user_id IS NOT NULL GROUP BY user_id),
    samples AS (
        SELECT salt, {bucket("salt", 2)} = 1 AS is_test, value
        FROM (SELECT 'aa_' || unnest(range(1, 101)) AS salt) LEFT JOIN users ON true)
    SELECT salt, n_test, n_control, t, df, p_value, coalesce(p_value <= 0.05, false) AS significant
    FROM ({welch("samples", "salt")})"""
