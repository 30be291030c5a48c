"""DuckDB SQL for the results of the ingest jobs."""

from __future__ import annotations

_FEED_FIELDS = {
    "user_id": "BIGINT",
    "post_id": "BIGINT",
    "action": "TEXT",
    "ts": "TIMESTAMP",
    "gender": "INT",
    "age": "INT",
    "os": "TEXT",
    "source": "TEXT",
    "country": "TEXT",
    "exp_group": "INT",
}
_MESSAGE_FIELDS = {"user_id": "BIGINT", "receiver_id": "BIGINT", "ts": "TIMESTAMP"}


def _parse_lines(table: str, fields: dict[str, str]) -> str:
    """Return SQL that splits each distinct line into ``texts`` and casts every parseable field."""

    def parse_field(raw_expr: str, sql_type: str) -> str:
        cast_expr = f"try_cast({raw_expr} AS {sql_type})"
        is_parseable = {
            "TEXT": rf"{raw_expr} != '\N'",
            "TIMESTAMP": f"strftime({cast_expr}, '%Y-%m-%d %H:%M:%S') = {raw_expr}"
            f" AND year({cast_expr}) BETWEEN 1 AND 9999",
        }.get(sql_type, f"regexp_full_match({raw_expr}, '-?[0-9]+')")
        return f"if({is_parseable}, {cast_expr}, NULL)"

    select_list = ", ".join(
        f"{parse_field(f'texts[{index}]', sql_type)} AS {name}"
        for index, (name, sql_type) in enumerate(fields.items(), start=1)
    )
    return f"""
        SELECT line_id, texts, {select_list}
        FROM (SELECT DISTINCT line_id, string_split(line, chr(9)) AS texts FROM {table})"""


def _validation_outcomes(
    service: str, table: str, target_column: str, default_outcome: str
) -> str:
    return f"""
        SELECT '{service}' AS service, ts::DATE AS day,
               CASE WHEN ts IS NULL THEN 'no_time' WHEN user_id IS NULL THEN 'no_user'
                    WHEN {target_column} IS NULL THEN 'no_target' ELSE {default_outcome} END AS outcome,
               count(*) AS n_rows
        FROM {table} GROUP BY 1, 2, 3"""


def _delivery_metrics(service: str, table: str, fields: dict[str, str]) -> str:
    return f"""
        SELECT '{service}' AS service, ts::DATE AS day, count(*) AS n_rows,
               count(*) - count(DISTINCT row({", ".join(fields)})) AS n_repeats,
               count(*) FILTER (loaded_at > ts + INTERVAL 15 MINUTE) AS n_late,
               count(*) FILTER (loaded_at < ts) AS n_early,
               floor(max(epoch_us(loaded_at) - epoch_us(ts)) / 1e6)::BIGINT AS max_delay_seconds
        FROM {table} GROUP BY 1, 2"""


_ACTION_OUTCOME = "if(action IN ('view', 'like'), 'stored', 'bad_action')"

EVENT_LOGS_STORE = f"""
    {_validation_outcomes("feed", "feed_actions", "post_id", _ACTION_OUTCOME)}
    UNION ALL {_validation_outcomes("messenger", "message_actions", "receiver_id", "'stored'")}"""

FEED_LINES_INGEST = rf"""
    SELECT line_id, status, if(status = 'ok', COLUMNS(* EXCLUDE (line_id, status, texts)), NULL)
    FROM (
        SELECT *,
               CASE WHEN len(texts) IS DISTINCT FROM 10 THEN 'bad_shape'
                    WHEN {" + ".join(f"({name} IS NULL)::INT" for name in _FEED_FIELDS)}
                         > len([text FOR text IN texts IF text = '\N']) THEN 'bad_value'
                    ELSE 'ok' END AS status
        FROM ({_parse_lines("feed_lines", _FEED_FIELDS)}))"""

MESSAGE_LINES_MERGE = f"""
    WITH exported AS (
        SELECT user_id, receiver_id, ts, count(*) AS n_exported
        FROM ({_parse_lines("message_lines", _MESSAGE_FIELDS)})
        WHERE len(texts) = 3 AND COLUMNS(*) IS NOT NULL GROUP BY ALL),
    logged AS (
        SELECT user_id, receiver_id, date_trunc('second', ts) AS ts, count(*) AS n
        FROM message_actions GROUP BY 1, 2, 3)
    SELECT exported.*, coalesce(n, 0) AS n_logged, greatest(n_exported - n_logged, 0) AS n_added,
           n_logged + n_added AS n_after
    FROM exported LEFT JOIN logged USING (user_id, receiver_id, ts)"""

LOG_DELIVERY_AUDIT = f"""
    {_delivery_metrics("feed", "feed_actions", _FEED_FIELDS)}
    UNION ALL {_delivery_metrics("messenger", "message_actions", _MESSAGE_FIELDS)}"""
