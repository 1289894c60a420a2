"""DuckDB reference queries for the exact (non-approximate) plans in ``plans.diagnostics``."""

from motecast.measures import GASES, PARTICLES
from motecast.plans.inputs_sql import (
    N_OUT_OF_RANGE,
    READINGS_CTE,
    RUN_TIME,
    SERIES_CTE,
    STATION_NAME,
    STORED_DAYS_CTE,
    LAST_TRAINED_CTE,
    WIDE_LIMITS_CTE,
    expand_template,
)

_STATISTICS_TEMPLATE = "avg(#) AS #_mean, min(#) AS #_min, max(#) AS #_max, median(#) AS #_median, stddev_pop(#) AS #_sd"
_PM_RATIO = "CASE WHEN pm10 > 0 THEN pm25 / pm10 ELSE 0 END"

PM_DIAGNOSTICS_JOB = f"""WITH {READINGS_CTE}
SELECT device_id, count(*) AS n_readings, {expand_template(_STATISTICS_TEMPLATE, PARTICLES)},
    {expand_template("count(*) FILTER (# > 200) AS #_over_200", PARTICLES)}, avg(pm25) > 100 AS unit_suspect
FROM readings GROUP BY device_id"""

PM25_BAND_HISTOGRAM = f"""WITH {READINGS_CTE},
bands(band, lower_bound, upper_bound) AS (VALUES
    ('Good', 0, 25), ('Moderate', 25, 50), ('Unhealthy for Sensitive', 50, 100),
    ('Unhealthy', 100, 200), ('Very Unhealthy', 200, 300), ('Hazardous', 300, NULL)
)
SELECT device_id, band, lower_bound,
    count(*) FILTER (pm25 >= lower_bound AND (pm25 < upper_bound OR upper_bound IS NULL)) AS n_readings,
    100 * n_readings / count(*) AS "percent"
FROM readings, bands GROUP BY device_id, band, lower_bound"""

PM25_OUTLIER_LISTING = f"""WITH {READINGS_CTE}
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY ts, pm25)::INT AS position,
    strftime(ts, '%Y-%m-%dT%H:%M:%S') AS time_text, pm25, count(*) OVER (PARTITION BY device_id) AS n_outliers,
    greatest(0, n_outliers - 10) AS n_more
FROM readings WHERE pm25 > 150 QUALIFY position <= 10"""

FIRST_LAST_READINGS = f"""WITH {READINGS_CTE},
placed AS (
    SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY ts, pm25, pm10, temperature) AS position,
        ts, pm25, pm10, temperature, {_PM_RATIO} AS pm_ratio, count(*) OVER (PARTITION BY device_id) AS n
    FROM readings
)
SELECT device_id, 'first' AS side, * EXCLUDE (device_id, n) FROM placed WHERE position <= 10
UNION ALL SELECT device_id, 'last', * EXCLUDE (device_id, n) FROM placed WHERE n > 10 AND position > n - 10"""

PM_RATIO_CHECK = f"""WITH {READINGS_CTE}
SELECT device_id, count(*) AS n_readings, count(*) FILTER (pm25 > pm10) AS n_higher,
    100 * n_higher / n_readings AS percent_higher, 5 * n_higher > n_readings AS warning, avg({_PM_RATIO}) AS mean_ratio
FROM readings GROUP BY device_id"""

FLEET_MEASURE_STATISTICS = f"""WITH {READINGS_CTE}
SELECT measure, count(*) AS n_readings, avg(value) AS mean, min(value) AS minimum, max(value) AS maximum,
    median(value) AS median, stddev_pop(value) AS sd
FROM reading_values GROUP BY measure"""

DEVICE_HEALTH_REPORT = f"""WITH {READINGS_CTE}, {STORED_DAYS_CTE}, {LAST_TRAINED_CTE}, {WIDE_LIMITS_CTE},
known AS (
    SELECT device_id FROM devices UNION SELECT device_id FROM raw_readings UNION SELECT device_id FROM daily_history
)
SELECT device_id, device_id IN (SELECT device_id FROM devices) AS registered,
    (SELECT count(*) FROM items WHERE device_id = known.device_id) AS n_items,
    (SELECT count(*) FROM readings WHERE device_id = known.device_id) AS n_valid,
    (SELECT count(*) - count(DISTINCT ts) FROM readings WHERE device_id = known.device_id) AS n_repeated_times,
    (SELECT count(*) FROM readings, wide_limits WHERE device_id = known.device_id AND {N_OUT_OF_RANGE} > 0)
        AS n_out_of_range,
    (SELECT max(ts) FROM readings WHERE device_id = known.device_id) AS last_ts,
    (SELECT count(*) FROM stored WHERE device_id = known.device_id) AS stored_days,
    (SELECT count(*) FROM averages ANTI JOIN stored USING (device_id, day) WHERE device_id = known.device_id)
        AS unstored_days,
    last_trained
FROM known LEFT JOIN trainings USING (device_id)"""

FILE_INVENTORY = """WITH files AS (
    SELECT device_id, 'archive' AS kind, modified_at, coalesce(body, '') AS body FROM history_files
    UNION ALL SELECT device_id, 'document', modified_at, coalesce(body, '') FROM station_documents
),
listed AS (
    SELECT device_id, unnest(['archive', 'document']) AS kind
    FROM (SELECT device_id FROM devices UNION SELECT device_id FROM files)
)
SELECT device_id, kind, device_id IN (SELECT device_id FROM devices) AS registered, count(body) AS n_files,
    coalesce(sum(strlen(body)), 0)::BIGINT AS n_bytes,
    coalesce(sum(len(string_split(body, chr(10))) - (string_split(body, chr(10))[-1] = '')::INT), 0)::BIGINT AS n_lines,
    max(modified_at)::TIMESTAMP AS last_modified
FROM listed LEFT JOIN files USING (device_id, kind) GROUP BY device_id, kind"""

OUTPUT_FRESHNESS_JOB = f"""WITH {LAST_TRAINED_CTE},
newest AS (
    SELECT DISTINCT * FROM forecast_rows QUALIFY written_at = max(written_at) OVER (PARTITION BY device_id)
)
SELECT device_id, last_trained, written_at::TIMESTAMP AS forecast_written_at, count(line_no) AS forecast_lines,
    {expand_template("(count(*) FILTER (isfinite(forecasted_#)) > 0)::INT", GASES, " + ")} AS forecast_gases,
    first(date_text ORDER BY line_no) AS first_date_text,
    (epoch_us({RUN_TIME}) - epoch_us(written_at)) / 3600e6 AS forecast_age_hours,
    modified_at::TIMESTAMP AS document_modified_at
FROM devices LEFT JOIN trainings USING (device_id) LEFT JOIN newest USING (device_id)
    LEFT JOIN station_documents USING (device_id)
GROUP BY device_id, last_trained, written_at, modified_at"""

FLEET_DAILY_SUMMARY = f"""WITH {SERIES_CTE}
SELECT day, gas, count(*) AS n_devices, avg(value) AS mean, min(value) AS minimum, max(value) AS maximum,
    sum(value * sample_count) FILTER (sample_count > 0) / sum(sample_count) FILTER (sample_count > 0) AS weighted_mean
FROM series WHERE value IS NOT NULL GROUP BY day, gas"""

WORST_STATIONS_BY_DAY = f"""WITH {SERIES_CTE}
SELECT day, row_number() OVER (PARTITION BY day ORDER BY value DESC, device_id)::INT AS place, device_id,
    {STATION_NAME} AS station_name, value AS pm25
FROM series JOIN devices USING (device_id) WHERE gas = 'pm25' AND value IS NOT NULL QUALIFY place <= 10"""
