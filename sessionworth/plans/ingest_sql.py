"""DuckDB reference SQL for the queries in ``ingest``."""

from sessionworth.plans.common_sql import TRAIN_CTES, parse_timestamp

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def _extract_field(name: str) -> str:
    field_expr = f"fields[list_position(names, '{name}')]"
    return (
        f"CASE WHEN {field_expr} NOT IN ('', 'NA', 'NaN', 'null') THEN {field_expr} END"
    )


_VALIDATED_LINES_CTES = rf"""
marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
        if(is_header AND starts_with(line, chr(65279)), line[2:], line) AS body
    FROM csv_lines),
split AS (
    SELECT *, CASE WHEN regexp_full_match(body || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN [
        if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(body || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
    FROM marked),
headers AS (
    SELECT file_id, coalesce(fields, []) AS names,
        [c FOR c IN ['category_id', 'event_time', 'event_type', 'product_id', 'user_id',
            'user_session'] IF NOT list_contains(names, c)] AS missing_columns,
        list_contains(names, 'session_value') AS has_label
    FROM split WHERE is_header),
texts AS (
    SELECT *, {_extract_field("event_time")} AS time_text, trim({_extract_field("session_value")}, ' ') AS number
    FROM split JOIN headers USING (file_id)),
checked AS (
    SELECT *,
        coalesce(NOT is_header AND line <> '' AND len(missing_columns) = 0
            AND len(fields) <= len(names), false) AS accepted,
        {parse_timestamp("time_text")} AS event_time,
        CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(number AS DOUBLE)) THEN number::DOUBLE END AS session_value
    FROM texts)"""

INGESTED_EVENTS = f"""
WITH {_VALIDATED_LINES_CTES}
SELECT file_id, line_no, event_time, {_extract_field("event_type")} AS event_type,
    {_extract_field("product_id")} AS product_id, {_extract_field("category_id")} AS category_id,
    {_extract_field("user_id")} AS user_id, {_extract_field("user_session")} AS user_session, session_value
FROM checked WHERE accepted"""

EVENT_FILE_CHECKS = f"""
WITH {_VALIDATED_LINES_CTES}
SELECT file_id, missing_columns, has_label,
    count(*) FILTER (NOT is_header AND line = '') AS empty_lines,
    count(*) FILTER (accepted) AS accepted_lines,
    count(*) FILTER (NOT is_header AND line <> '' AND NOT accepted) AS rejected_lines,
    count(*) FILTER (accepted AND event_time IS NULL) AS untimed_lines,
    count(*) FILTER (accepted AND session_value IS NULL) AS unlabelled_lines
FROM checked GROUP BY ALL"""

PARSED_TIMES = f"""
WITH {TRAIN_CTES} SELECT user_session, user_id, event_time, instant AS parsed_time FROM train_log"""
