"""SQL reference queries that exactly reproduce the results of ``plans.publishing``."""

from motecast.measures import GASES, MEASURE_LABELS, CONCENTRATION_UNIT
from motecast.plans.forecasts_sql import TRENDS_CTES
from motecast.plans.inputs_sql import (
    SERIES_CTE,
    STATION_NAME,
    clip_to_limits,
    expand_template,
    parse_iso_date,
    parse_json_object,
    parse_timestamp,
)

FORECAST_PUBLISH_JOB = f"""WITH {SERIES_CTE}, {TRENDS_CTES}
SELECT device_id, forecast_day::VARCHAR AS date_text, {expand_template("max(value) FILTER (gas = '#') AS forecasted_#", GASES)}
FROM trends SEMI JOIN devices USING (device_id) GROUP BY device_id, forecast_day"""

_GAS_CELLS_TEMPLATE = "SELECT *, '{gas}' AS gas, '{label}' AS gas_label, forecasted_{gas} AS raw_value FROM forecast_lines"

_FORECAST_CELLS_CTE = f"""forecast_lines AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, written_at ORDER BY line_no)::INT AS step
    FROM (SELECT DISTINCT * FROM forecast_rows)
),
cells AS ({" UNION ALL ".join(_GAS_CELLS_TEMPLATE.format(gas=gas, label=MEASURE_LABELS[gas]) for gas in GASES)})"""

FORECAST_REPUBLISH_JOB = f"""WITH {_FORECAST_CELLS_CTE},
newest AS (SELECT * FROM cells QUALIFY written_at = max(written_at) OVER (PARTITION BY device_id))
SELECT device_id, gas_label AS gas, count(*)::INT AS forecast_days, list(date_text ORDER BY step) AS dates,
    list(CASE WHEN isfinite(raw_value) THEN raw_value END ORDER BY step) AS forecast_values, '{CONCENTRATION_UNIT}' AS unit
FROM newest GROUP BY device_id, gas_label HAVING bool_or(isfinite(raw_value))"""

_PUBLISHED_FORECASTS_CTE = f"""{_FORECAST_CELLS_CTE},
published AS (
    SELECT device_id, written_at::TIMESTAMP AS written_at, step, gas, {parse_iso_date("date_text")} AS forecast_day,
        raw_value, {clip_to_limits("raw_value")} AS value,
        CASE WHEN raw_value < lo THEN 'min' WHEN raw_value > hi THEN 'max' ELSE 'no' END AS capped
    FROM cells LEFT JOIN measure_limits ON measure = gas WHERE isfinite(raw_value)
)"""

PUBLISHED_FORECAST_LONG = f"WITH {_PUBLISHED_FORECASTS_CTE} SELECT * FROM published"

PUBLISHED_FORECAST_ACCURACY = f"""WITH {SERIES_CTE}, {_PUBLISHED_FORECASTS_CTE},
errors AS (
    SELECT *, value - actual AS error
    FROM published JOIN (SELECT device_id, gas, day AS forecast_day, value AS actual FROM series)
        USING (device_id, gas, forecast_day)
    WHERE actual IS NOT NULL
)
SELECT gas, step, count(*) AS n_pairs, count(DISTINCT device_id) AS n_devices, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, avg(error) AS bias,
    CASE WHEN count(DISTINCT actual) > 1 THEN 1 - sum(error * error) / (var_pop(actual) * count(*)) END AS r2
FROM errors GROUP BY gas, step"""

_DOCUMENTS_CTE = f"""documents AS (
    SELECT device_id, {parse_json_object("body")} AS document, (document -> '$.dates')::VARCHAR[] AS dates
    FROM station_documents
),
entries AS (
    SELECT documents.*, entry.key AS gas, entry.value ->> '$.unit' AS unit,
        (entry.value -> '$.values')::DOUBLE[] AS numbers
    FROM documents, json_each(document, '$.gases') AS entry WHERE json_type(document, '$.gases') = 'OBJECT'
)"""

STATION_DOCUMENTS_READ = f"""WITH {_DOCUMENTS_CTE}
SELECT device_id, gas, step, dates[step] AS date_text, numbers[step] AS value, unit,
    {parse_timestamp("(document ->> '$.updated_at')")} AS updated_at, document ->> '$.station_name' AS station_name
FROM (SELECT *, generate_subscripts(numbers, 1)::INT AS step FROM entries)"""

STATION_DOCUMENT_CHECK = f"""WITH {_DOCUMENTS_CTE},
parts AS (
    SELECT *, document ->> '$.device_id' AS inner_id, (document ->> '$.forecast_days')::INT AS declared,
        coalesce(json_keys(document, '$.gases'), []) AS names, [{expand_template("'#'", map(MEASURE_LABELS.get, GASES))}] AS labels
    FROM documents WHERE document IS NOT NULL
),
findings AS (
    SELECT device_id,
        CASE WHEN inner_id IS NULL THEN 'absent' WHEN inner_id = device_id THEN 'same' ELSE 'other' END AS id_state,
        list_sort([name FOR name IN labels IF NOT list_contains(names, name)]) AS missing_gases,
        list_sort([name FOR name IN names IF NOT list_contains(labels, name)]) AS unknown_gases,
        declared IS NOT DISTINCT FROM coalesce(len(dates), 0) AND NOT EXISTS (
            SELECT 1 FROM entries WHERE device_id = parts.device_id AND coalesce(len(numbers), 0) <> declared
        ) AS lengths_agree
    FROM parts
)
SELECT device_id, document IS NOT NULL AS readable, id_state, missing_gases, unknown_gases, lengths_agree
FROM documents LEFT JOIN findings USING (device_id)"""

STATION_DASHBOARD_JOB = f"""WITH {_DOCUMENTS_CTE},
gas_lists AS (
    SELECT device_id, list({{'name': gas, 'unit': unit, 'values': numbers}} ORDER BY gas) AS gas_list
    FROM entries GROUP BY device_id
),
stations AS (
    SELECT *, device_id IN (SELECT device_id FROM forecast_rows) AS csv_exists,
        device_id IN (SELECT device_id FROM station_documents) AS json_exists
    FROM devices
),
rated AS (SELECT *, csv_exists AND json_exists AS succeeded FROM stations)
SELECT device_id, {STATION_NAME} AS station_name, csv_file, csv_exists, json_exists,
    CASE WHEN succeeded THEN 'success' ELSE 'failed' END AS status, 4 * succeeded::INT AS forecast_days,
    CASE WHEN succeeded AND document IS NOT NULL THEN coalesce(dates, []) END AS dates,
    CASE WHEN succeeded AND document IS NOT NULL THEN coalesce(gas_list, []) END AS gases,
    count(*) OVER () AS total_stations, count(*) FILTER (succeeded) OVER () AS successful_stations,
    count(*) FILTER (NOT succeeded) OVER () AS failed_stations
FROM rated LEFT JOIN documents USING (device_id) LEFT JOIN gas_lists USING (device_id)"""

PUBLISH_NAME_CLASHES = """SELECT device_id, replace(device_id, '-', '_') AS suffix,
    'forecast_' || suffix || '.csv' AS csv_name, 'forecast_' || suffix || '.json' AS json_name,
    coalesce((
        SELECT list(other.device_id ORDER BY other.device_id) FROM devices AS other
        WHERE other.device_id <> devices.device_id
            AND replace(other.device_id, '-', '_') = replace(devices.device_id, '-', '_')
    ), []) AS clashes_with
FROM devices"""
