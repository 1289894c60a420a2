"""Reference SQL queries for ``plans.history``."""

from motecast.measures import DAILY_FILE_LAYOUT, MEASURE_LABELS
from motecast.plans.feed_sql import EXPORT_INGEST
from motecast.plans.inputs_sql import (
    CLIPPED_MEASURES,
    DAILY_MEANS,
    MEASURE_LIST,
    N_OUT_OF_RANGE,
    READINGS_CTE,
    RUN_DAY,
    STORED_DAYS_CTE,
    WIDE_LIMITS_CTE,
    parse_file_date,
    expand_template,
    parse_iso_date,
    parse_number,
)

HISTORY_LOAD = f"WITH {STORED_DAYS_CTE} SELECT * FROM stored"

HISTORY_BACKFILL = f"""WITH {READINGS_CTE}, {STORED_DAYS_CTE}
SELECT *, 'stored' AS origin FROM stored
UNION ALL SELECT *, 'added' FROM averages ANTI JOIN stored USING (device_id, day)"""

UPSERTED_CTES = f"""{READINGS_CTE}, {STORED_DAYS_CTE},
upserted AS (
    SELECT *, 'kept' AS origin FROM stored ANTI JOIN averages USING (device_id, day)
    UNION ALL SELECT *, 'replaced' FROM averages SEMI JOIN stored USING (device_id, day)
    UNION ALL SELECT *, 'added' FROM averages ANTI JOIN stored USING (device_id, day)
)"""

HISTORY_UPSERT = f"WITH {UPSERTED_CTES} SELECT * FROM upserted"

HISTORY_REPAIR_JOB = f"""WITH {READINGS_CTE}, {STORED_DAYS_CTE}
SELECT averages.*, averages.sample_count AS new_readings,
    stored.sample_count AS stored_count, stored.pm25 AS stored_pm25,
    CASE WHEN stored.day IS NULL THEN 'added' WHEN new_readings > stored_count THEN 'replaced' ELSE 'kept' END AS action
FROM averages LEFT JOIN stored ON stored.device_id = averages.device_id AND stored.day = averages.day"""

FROZEN_DAY_AUDIT = f"""WITH {READINGS_CTE}, {STORED_DAYS_CTE}
SELECT device_id, day, stored.sample_count AS stored_count, averages.sample_count AS actual_count,
    actual_count - stored_count AS missed_readings, stored.pm25 AS stored_pm25, averages.pm25 AS actual_pm25,
    actual_pm25 - stored_pm25 AS pm25_shift, coalesce(missed_readings > 0, false) AS frozen_early
FROM stored JOIN averages USING (device_id, day)"""

HISTORY_CSV_EXPORT = f"""WITH {STORED_DAYS_CTE}
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY day)::INT AS position,
    strftime(day, '%d-%m-%Y') AS date_text, {MEASURE_LIST}, sample_count
FROM stored"""

HISTORY_RECENT_ENTRIES = f"""WITH {STORED_DAYS_CTE}
SELECT device_id, day, row_number() OVER (PARTITION BY device_id ORDER BY day DESC)::INT AS recency,
    pm25, temperature, sample_count, day = {RUN_DAY} AS is_today
FROM stored QUALIFY recency <= 5"""

HISTORY_SHAPE = f"""WITH {STORED_DAYS_CTE},
known AS (SELECT device_id FROM devices UNION SELECT device_id FROM daily_history),
steps_back AS (
    SELECT device_id FROM dated_lines WHERE day IS NOT NULL
    QUALIFY day < lag(day) OVER (PARTITION BY device_id ORDER BY line_no)
)
SELECT device_id, count(line_no) AS n_lines, count(line_no) - count(day) AS bad_date_lines,
    count(day) - count(DISTINCT day) AS repeated_lines, count(DISTINCT day) AS n_days,
    min(day) AS first_day, max(day) AS last_day, device_id NOT IN (SELECT device_id FROM steps_back) AS in_order
FROM known LEFT JOIN dated_lines USING (device_id) GROUP BY device_id"""

HISTORY_GAPS = f"""WITH {READINGS_CTE}, {STORED_DAYS_CTE},
gaps AS (
    SELECT device_id, day + 1 AS gap_start, lead(day) OVER (PARTITION BY device_id ORDER BY day) - 1 AS gap_end
    FROM stored
)
SELECT *, (gap_end - gap_start + 1)::INT AS missing_days,
    (SELECT count(*) FROM averages WHERE device_id = gaps.device_id AND day BETWEEN gap_start AND gap_end)::INT
        AS restorable_days
FROM gaps WHERE gap_end >= gap_start"""

HISTORY_CLIP = f"""WITH {STORED_DAYS_CTE}, {WIDE_LIMITS_CTE}
SELECT device_id, day, {CLIPPED_MEASURES}, sample_count, n_clipped
FROM (SELECT *, {N_OUT_OF_RANGE} AS n_clipped FROM stored, wide_limits)"""

HISTORY_OUTLIER_COUNTS = f"""WITH {STORED_DAYS_CTE},
stored_values AS ({expand_template("SELECT device_id, '#' AS measure, # AS value FROM stored", joiner=" UNION ALL ")})
SELECT device_id, measure, count(value) AS n_values, count(*) FILTER (value < lo) AS n_below,
    count(*) FILTER (value >= lo AND value > hi) AS n_above, n_below + n_above AS n_outliers
FROM stored_values LEFT JOIN measure_limits USING (measure) GROUP BY device_id, measure"""

_FILE_LINES_CTE = r"""file_lines AS (
    SELECT *, regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM history_files
)"""

HISTORY_SCHEMA_CHECK = f"""WITH {_FILE_LINES_CTE},
headers AS (
    SELECT *, CASE WHEN lines[1] = '' THEN [] ELSE string_split(lines[1], ',') END AS names,
        [{expand_template("'#'", DAILY_FILE_LAYOUT.values())}] AS layout
    FROM file_lines
)
SELECT file_path, device_id, len(names)::INT AS n_columns,
    list_sort([name FOR name IN layout IF NOT list_contains(names, name)]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN names IF NOT list_contains(layout, name)])) AS extra_columns,
    list_sort(list_distinct(names)) = list_sort(layout) AS same_columns, names = layout AS same_order
FROM headers"""


def _cell_expr(column_name: str) -> str:
    return f"cells[list_position(headings, '{column_name}')]"


_ARCHIVED_CTES = f"""{_FILE_LINES_CTE},
numbered AS (
    SELECT file_path, device_id, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM file_lines
),
split_lines AS (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, '"([^"]|"")*"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM numbered
),
archived AS (
    SELECT file_path, line_no, device_id,
        CASE WHEN list_contains(headings, 'timestamp') THEN {parse_iso_date(_cell_expr("timestamp"))}
            ELSE {parse_file_date(_cell_expr("DATE"))} END AS day,
        {", ".join(f"{parse_number(_cell_expr(label))} AS {measure}" for measure, label in MEASURE_LABELS.items())},
        {parse_number(_cell_expr("SampleCount"))} AS sample_count, modified_at
    FROM split_lines JOIN (SELECT file_path, cells AS headings FROM split_lines WHERE line_no = 1) USING (file_path)
    WHERE line_no > 1 AND line <> ''
)"""

HISTORY_FILES_IMPORT = (
    f"WITH {_ARCHIVED_CTES} SELECT * EXCLUDE (modified_at) FROM archived"
)

HISTORY_ARCHIVE_MERGE = f"""WITH {STORED_DAYS_CTE}, {_ARCHIVED_CTES}
SELECT device_id, day, NULL AS file_path, {MEASURE_LIST}, sample_count::DOUBLE AS sample_count FROM stored
UNION ALL
SELECT device_id, day, file_path, {MEASURE_LIST}, sample_count
FROM archived ANTI JOIN stored USING (device_id, day) WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, day ORDER BY modified_at DESC, file_path DESC, line_no) = 1"""

HISTORY_REBUILD_JOB = f"""WITH {READINGS_CTE}, {_ARCHIVED_CTES},
dumped AS ({EXPORT_INGEST}),
remaining AS (
    SELECT device_id, day, {MEASURE_LIST} FROM readings
    UNION ALL
    SELECT device_id, ts::DATE, {MEASURE_LIST} FROM dumped ANTI JOIN readings USING (device_id, ts)
    WHERE outcome = 'valid'
),
measured AS (SELECT device_id, day, {DAILY_MEANS} FROM remaining GROUP BY device_id, day)
SELECT device_id, day, 'readings' AS source, NULL AS file_path, {MEASURE_LIST}, sample_count::DOUBLE AS sample_count
FROM measured
UNION ALL
SELECT device_id, day, 'archive', file_path, {MEASURE_LIST}, sample_count
FROM archived ANTI JOIN measured USING (device_id, day) WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id, day ORDER BY modified_at DESC, file_path DESC, line_no) = 1"""

HISTORY_SOURCE_FALLBACK = f"""WITH {STORED_DAYS_CTE}, {_ARCHIVED_CTES}, {WIDE_LIMITS_CTE},
chosen AS (
    SELECT first(file_path ORDER BY modified_at DESC, file_path DESC) AS file_path
    FROM archived ANTI JOIN stored USING (device_id) WHERE day IS NOT NULL GROUP BY device_id
),
loaded AS (
    SELECT device_id, day, 'local' AS source, NULL AS file_path, {MEASURE_LIST}, sample_count::DOUBLE AS sample_count
    FROM stored
    UNION ALL
    SELECT device_id, day, 'archive', file_path, {MEASURE_LIST}, sample_count
    FROM archived SEMI JOIN chosen USING (file_path) WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, day ORDER BY line_no) = 1
)
SELECT device_id, day, source, file_path, {CLIPPED_MEASURES}, sample_count
FROM loaded SEMI JOIN devices USING (device_id), wide_limits"""
