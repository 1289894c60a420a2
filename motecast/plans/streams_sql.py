"""SQL reference queries for the final results of ``plans.streams``.

The ``*_BY_BATCH`` queries depend on micro-batch boundaries and require a ``batch_no`` column in ``raw_readings``.
"""

from motecast.plans.daily_sql import DAILY_AVERAGES
from motecast.plans.feed_sql import EXPORT_INGEST
from motecast.plans.forecasts_sql import TREND_REPLAY_CTES
from motecast.plans.history_sql import UPSERTED_CTES
from motecast.plans.inputs_sql import (
    DAILY_MEANS,
    MEASURE_LIST,
    N_OUT_OF_RANGE,
    READINGS_CTE,
    RUN_DAY,
    RUN_TIME,
    STORED_DAYS_CTE,
    WIDE_LIMITS_CTE,
    expand_template,
    build_series_cte,
)

STREAM_DAILY_AVERAGES = DAILY_AVERAGES

STREAM_HISTORY_APPEND = f"""WITH {READINGS_CTE}, {STORED_DAYS_CTE}
SELECT *, 'stored' AS origin FROM stored
UNION ALL
SELECT *, 'added' FROM averages ANTI JOIN stored USING (device_id, day)
WHERE (SELECT max(ts) FROM readings) >= day + INTERVAL 48 HOUR"""

STREAM_QUALITY_COUNTERS = f"""WITH {READINGS_CTE}, {WIDE_LIMITS_CTE}
SELECT device_id, day, count(*) AS n_readings, count(*) FILTER (pm25 > 150) AS pm25_over_150,
    count(*) FILTER (pm25 > 200) AS pm25_over_200, count(*) FILTER (pm10 > 200) AS pm10_over_200,
    count(*) FILTER (pm25 > pm10) AS pm25_above_pm10, count(*) FILTER ({N_OUT_OF_RANGE} > 0) AS n_out_of_range
FROM readings, wide_limits GROUP BY device_id, day"""

STREAM_EXPORT_INGEST = f"""SELECT file_path, count(*) FILTER (outcome = 'valid') AS n_loaded,
    count(*) FILTER (outcome <> 'valid') AS n_quarantined, count(*) FILTER (outcome = 'corrupt') AS n_corrupt,
    count(DISTINCT device_id) AS n_devices, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({EXPORT_INGEST}) GROUP BY file_path"""

STREAM_DISTINCT_READINGS = (
    f"WITH {READINGS_CTE} SELECT DISTINCT device_id, ts, {MEASURE_LIST} FROM readings"
)

STREAM_DEVICE_STATUS = f"""WITH {READINGS_CTE},
latest AS (
    SELECT device_id, count(*) OVER (PARTITION BY device_id) AS n, ts, pm25, temperature FROM readings
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, pm25 DESC, temperature DESC) = 1
)
SELECT device_id, coalesce(n, 0) AS n_readings, ts AS last_ts, pm25, temperature,
    CASE WHEN ts >= {RUN_DAY} THEN 'today' WHEN ts >= {RUN_TIME} - INTERVAL 7 DAY THEN 'recent'
        WHEN ts IS NOT NULL THEN 'silent' ELSE 'never' END AS status
FROM devices LEFT JOIN latest USING (device_id)"""

STREAM_REPORTING_SESSIONS = f"""WITH {READINGS_CTE},
pauses AS (SELECT device_id, ts, pm25, ts - lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS pause FROM readings),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECOND) OVER (PARTITION BY device_id ORDER BY ts) AS spell
    FROM pauses
)
SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings, avg(pm25) AS mean_pm25
FROM numbered GROUP BY device_id, spell"""

STREAM_FORECAST_REFRESH = f"""WITH {UPSERTED_CTES}, {build_series_cte("upserted")}, {TREND_REPLAY_CTES}
SELECT device_id, gas, step, forecast_day, n_days::BIGINT AS history_days, value
FROM replayed SEMI JOIN readings USING (device_id) WHERE position = n_days"""

# For each batch, the cumulative readings of the device-days that it updates.
_CUMULATIVE_READINGS_CTE = f"""{READINGS_CTE},
so_far AS (
    SELECT touched.batch_no, device_id, day, {MEASURE_LIST}
    FROM (SELECT DISTINCT batch_no, device_id, day FROM readings) AS touched JOIN readings USING (device_id, day)
    WHERE readings.batch_no <= touched.batch_no
)"""

_MEASURE_MEAN_TEMPLATE = "SELECT batch_no, device_id, day, '#' AS measure, # AS mean, sample_count FROM versions"

REVISIONS_BY_BATCH = f"""WITH {_CUMULATIVE_READINGS_CTE},
versions AS (SELECT batch_no, device_id, day, {DAILY_MEANS} FROM so_far GROUP BY batch_no, device_id, day),
moves AS (
    SELECT batch_no, device_id, day, measure, lag(mean) OVER earlier AS previous, mean AS revised,
        sample_count - lag(sample_count, 1, 0) OVER earlier AS n_late, sample_count
    FROM ({expand_template(_MEASURE_MEAN_TEMPLATE, joiner=" UNION ALL ")})
    WINDOW earlier AS (PARTITION BY device_id, day, measure ORDER BY batch_no)
)
FROM moves WHERE previous IS DISTINCT FROM revised
    AND (SELECT max(ts) FROM readings WHERE batch_no < moves.batch_no) >= day + INTERVAL 48 HOUR"""

ALERTS_BY_BATCH = f"""WITH {_CUMULATIVE_READINGS_CTE}, {WIDE_LIMITS_CTE},
flags AS (
    SELECT batch_no, device_id, day, pm25 > 200 AS very_high_pm25, pm10 > 200 AS very_high_pm10,
        pm25 > pm10 AS swapped_particles, {N_OUT_OF_RANGE} > 0 AS out_of_range
    FROM so_far, wide_limits
),
states AS (
    SELECT batch_no, device_id, day, alert, count(*) FILTER (flagged) AS n_flagged, count(*) AS n_readings,
        CASE alert WHEN 'swapped_particles' THEN n_readings >= 10 AND 5 * n_flagged > n_readings
            WHEN 'out_of_range' THEN n_readings >= 10 AND 20 * n_flagged > n_readings
            ELSE n_flagged > 0 END AS stands
    FROM flags UNPIVOT (flagged FOR alert IN (very_high_pm25, very_high_pm10, swapped_particles, out_of_range))
    GROUP BY batch_no, device_id, day, alert
)
SELECT batch_no, device_id, day, alert, CASE WHEN stands THEN 'raised' ELSE 'cleared' END AS event,
    n_flagged, n_readings
FROM states QUALIFY stands <> lag(stands, 1, false) OVER (PARTITION BY device_id, day, alert ORDER BY batch_no)"""
