"""DuckDB reference query for the experiment monitor's results after the full feed is processed."""

from __future__ import annotations

from tallywick.plans.experiments_sql import WELCH_COLUMNS
from tallywick.plans.shared_sql import CONFIGURED_EXPERIMENT_UNITS, welch

STREAM_EXPERIMENT_MONITOR = f"""
    WITH samples AS (
        SELECT experiment_id, is_test, likes / nullif(views, 0) AS value
        FROM experiments LEFT JOIN ({CONFIGURED_EXPERIMENT_UNITS}) USING (experiment_id))
    SELECT experiment_id, {WELCH_COLUMNS} FROM ({welch("samples", "experiment_id")})"""
