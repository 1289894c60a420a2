"""SQL reference queries for ``plans.runs``, excluding values that depend on models trained during a run."""

from motecast.plans.daily_sql import REFRESHED_CTES
from motecast.plans.inputs_sql import RUN_DAY, RUN_TIME, STATION_NAME, STORED_DAYS_CTE

CONTROLLER_JOB = f"""WITH {REFRESHED_CTES}, {STORED_DAYS_CTE},
recent AS (SELECT device_id, day FROM items WHERE ts >= {RUN_TIME} - INTERVAL 7 DAY),
all_days AS (SELECT device_id, day FROM stored UNION SELECT device_id, day FROM refreshed),
phases AS (
    SELECT device_id,
        (SELECT count(*) FROM recent WHERE device_id = devices.device_id) AS recent_items,
        (SELECT count(*) FROM recent WHERE device_id = devices.device_id AND day = {RUN_DAY}) AS today_items,
        (SELECT count(*) FROM refreshed WHERE device_id = devices.device_id)::INT AS refreshed_days,
        (SELECT count(*) FROM all_days WHERE device_id = devices.device_id) AS history_days,
        (SELECT max(day) + 1 FROM all_days WHERE device_id = devices.device_id) AS first_forecast_day
    FROM devices
)
SELECT device_id, recent_items, today_items, refreshed_days, refreshed_days > 0 AS data_updated, history_days,
    CASE WHEN history_days > 0 THEN 'success' ELSE 'failed' END AS forecast_status, first_forecast_day
FROM phases"""

# Expected output of ``fleet_site_job``, excluding the two string columns that contain forecasts.
SITE_ENTRIES = f"""WITH {STORED_DAYS_CTE},
last_days AS (SELECT device_id, max(day) AS last_day FROM stored GROUP BY device_id)
SELECT device_id, {STATION_NAME} AS station_name, csv_file,
    CASE WHEN last_day IS NULL THEN 'failed' ELSE 'success' END AS status,
    CASE WHEN last_day IS NULL THEN 0 ELSE 4 END AS forecast_days,
    CASE WHEN last_day IS NOT NULL THEN [(last_day + step)::VARCHAR FOR step IN [1, 2, 3, 4]] END AS dates,
    count(*) OVER () AS total_stations, count(last_day) OVER () AS successful_stations,
    total_stations - successful_stations AS failed_stations
FROM devices LEFT JOIN last_days USING (device_id)"""
