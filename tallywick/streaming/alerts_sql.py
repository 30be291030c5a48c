"""DuckDB reference queries for the slot streams' results after all logs are processed."""

from __future__ import annotations

from tallywick.plans import alerts_sql
from tallywick.plans.shared_sql import SLOT

_ON_TIME = "loaded_at <= slot + INTERVAL 30 MINUTE"

STREAM_SLOT_METRICS = alerts_sql.slot_metrics(_ON_TIME)

STREAM_SIGMA_ALERTS = f"""
    SELECT * EXCLUDE (diff) FROM ({alerts_sql.backtest(_ON_TIME)}) WHERE level != 'ok'"""

EXACT_SLOT_USERS = f"""
    SELECT {SLOT} AS slot, service, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
    FROM (SELECT *, 'feed' AS service FROM feed_actions
          UNION ALL BY NAME SELECT *, 'messenger' AS service FROM message_actions)
    WHERE {_ON_TIME} GROUP BY ALL"""
