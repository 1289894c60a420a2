"""DuckDB reference queries for ``plans.feed``."""

from motecast.measures import MEASURE_ATTRIBUTES
from motecast.plans.inputs_sql import (
    HAS_INVALID_NUMBER,
    MEASURE_LIST,
    READINGS_CTE,
    RUN_TIME,
    parse_file_date,
    expand_template,
    parse_iso_date,
    parse_json_object,
    parse_number,
    parse_timestamp,
)

RECEIPT_TIME_PARSE = f"SELECT device_id, received_at, {parse_timestamp('received_at')} AS ts, ts::DATE AS day FROM raw_readings"

READINGS_INGEST = f"""WITH {READINGS_CTE}
SELECT device_id, ts, day,
    CASE WHEN payload.m.date.s <> '' THEN replace(payload.m.date.s, ':', '-') ELSE strftime(day, '%d-%m-%Y') END
        AS date_text,
    {MEASURE_LIST}
FROM readings"""

READING_OUTCOME_COUNTS = f"""WITH {READINGS_CTE}
SELECT device_id, count(*) AS n_items,
    {expand_template("count(*) FILTER (outcome = '#') AS #", ["no_payload", "no_time", "bad_time", "bad_number"])},
    count(*) FILTER (outcome = 'valid') AS n_valid, bad_time + bad_number AS n_errors,
    min(ts) FILTER (outcome = 'valid') AS first_ts, max(ts) FILTER (outcome = 'valid') AS last_ts
FROM items GROUP BY device_id"""

NEWEST_READINGS_PER_DEVICE = f"""WITH {READINGS_CTE}
SELECT device_id, ts, rank() OVER (PARTITION BY device_id ORDER BY ts DESC)::INT AS recency, {MEASURE_LIST}
FROM readings QUALIFY recency <= 5000"""

REQUIRED_FIELDS_CHECK = f"""SELECT device_id,
    CASE WHEN payload.m IS NULL THEN 'payload'
        ELSE concat_ws(',', {expand_template("CASE WHEN payload.m.# IS NULL THEN '#' END", ["date", *MEASURE_ATTRIBUTES.values()])})
    END AS missing_fields,
    count(*) AS n_items
FROM raw_readings GROUP BY 1, 2"""

PAYLOAD_DATE_CHECK = f"""WITH {READINGS_CTE},
texts AS (SELECT device_id, day, replace(coalesce(payload.m.date.s, ''), ':', '-') AS sent FROM readings),
lags AS (SELECT *, day - coalesce({parse_file_date("sent")}, {parse_iso_date("sent")}) AS lag_days FROM texts)
SELECT device_id, count(*) AS n_readings, count(*) FILTER (sent = '') AS no_date,
    count(*) FILTER (sent <> '' AND lag_days IS NULL) AS bad_date, count(*) FILTER (lag_days = 0) AS same_day,
    count(*) FILTER (lag_days IN (-1, 1)) AS one_day_off, count(*) FILTER (lag_days NOT IN (-1, 0, 1)) AS further_off,
    min(lag_days)::INT AS min_lag_days, max(lag_days)::INT AS max_lag_days
FROM lags GROUP BY device_id"""

DEAD_CHANNEL_CHECK = f"""WITH {READINGS_CTE}
SELECT device_id, measure, count(sent) AS n_sent, count(*) FILTER (sent IS NULL) AS n_missing,
    count(*) FILTER (sent = 0) AS n_zero, min(sent) AS min_sent, max(sent) AS max_sent,
    CASE WHEN n_sent = 0 THEN 'absent' WHEN n_sent >= 2 AND count(DISTINCT sent) = 1 THEN 'stuck' ELSE 'live' END
        AS state
FROM reading_values GROUP BY device_id, measure"""

FEED_INSPECTION_JOB = f"""WITH {READINGS_CTE}
SELECT device_id, ts, replace(payload.m.date.s, ':', '-') AS date_text, {parse_file_date("date_text")} AS payload_day,
    {MEASURE_LIST}, 1::BIGINT AS sample_count,
    {expand_template("(payload.m.# IS NULL)::INT", MEASURE_ATTRIBUTES.values(), " + ")} AS n_missing
FROM readings WHERE ts > {RUN_TIME} - INTERVAL 24 HOUR AND payload.m.date.s <> ''"""

_DUMP_ITEMS_CTE = f"dump_items AS (SELECT *, {parse_json_object('line_text')} AS item FROM export_lines)"

EXPORT_INGEST = rf"""WITH {_DUMP_ITEMS_CTE},
texts AS (
    SELECT *, item ->> '$.device_id.S' AS sender, item ->> '$.received_at.S' AS received_at,
        {", ".join(f"item ->> '$.payload.M.{name}.N' AS {measure}_text" for measure, name in MEASURE_ATTRIBUTES.items())}
    FROM dump_items
),
numbers AS (SELECT *, {parse_timestamp("received_at")} AS moment, {expand_template(parse_number("#_text") + " AS #_sent")} FROM texts)
SELECT file_path, line_no,
    CASE WHEN regexp_full_match(coalesce(line_text, ''), '\s*') THEN 'blank'
        WHEN item IS NULL THEN 'corrupt'
        WHEN coalesce(sender, '') = '' THEN 'no_device'
        WHEN json_type(item, '$.payload.M') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
        WHEN coalesce(received_at, '') = '' THEN 'no_time'
        WHEN moment IS NULL THEN 'bad_time'
        WHEN {HAS_INVALID_NUMBER} THEN 'bad_number'
        ELSE 'valid' END AS outcome,
    CASE WHEN outcome = 'valid' THEN sender END AS device_id, CASE WHEN outcome = 'valid' THEN moment END AS ts,
    {expand_template("CASE WHEN outcome = 'valid' THEN coalesce(#_sent, 0) END AS #")}
FROM numbers"""

PAYLOAD_ATTRIBUTE_CENSUS = f"""WITH {_DUMP_ITEMS_CTE},
attributes AS (
    SELECT item ->> '$.device_id.S' AS sender, entry.key AS attribute, entry.value AS typed_value
    FROM dump_items, json_each(item, '$.payload.M') AS entry
    WHERE json_type(item, '$.payload.M') = 'OBJECT'
),
tags AS (SELECT sender, attribute, unnest(json_keys(typed_value)) AS type_tag FROM attributes)
SELECT attribute, type_tag, count(*) AS n_items, count(DISTINCT sender) AS n_devices,
    (type_tag = 'S' AND attribute IN ('device_id', 'received_at', 'date', 'time'))
        OR (type_tag = 'N' AND attribute IN ({expand_template("'#'", MEASURE_ATTRIBUTES.values())})) AS expected
FROM tags GROUP BY attribute, type_tag"""
