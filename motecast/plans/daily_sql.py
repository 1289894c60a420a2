"""DuckDB reference queries for ``plans.daily``."""

from motecast.plans.inputs_sql import (
    DAILY_MEANS,
    READINGS_CTE,
    RUN_DAY,
    RUN_TIME,
    STORED_DAYS_CTE,
    parse_iso_date,
    round_half_even,
)

DAILY_AVERAGES = f"WITH {READINGS_CTE} SELECT * FROM averages"

DAILY_AVERAGES_SKIP_MISSING = f"""WITH {READINGS_CTE}
SELECT device_id, day, measure, count(*) AS sample_count, count(sent) AS n_sent,
    {round_half_even("avg(sent)")} AS mean_sent, {round_half_even("avg(value)")} AS mean_with_zeros
FROM reading_values GROUP BY device_id, day, measure"""

DAILY_COVERAGE = f"""WITH {READINGS_CTE},
device_days AS (
    SELECT device_id, day FROM readings
    UNION SELECT device_id, {RUN_DAY} - back::INT FROM devices, range(7) AS days(back)
)
SELECT device_id, day, count(ts) AS n_readings, count(ts) / 8640 AS coverage,
    count(DISTINCT time_bucket(INTERVAL 10 SECOND, ts))::INT AS filled_slots
FROM device_days LEFT JOIN readings USING (device_id, day) GROUP BY device_id, day"""

_SELECTED_CTES = f"""{READINGS_CTE},
scannable AS (
    SELECT *, coalesce(day, {parse_iso_date("left(ltrim(received_at, ' '), 10)")}) AS scan_day
    FROM items SEMI JOIN devices USING (device_id)
),
on_run_day AS (SELECT *, 'run_day' AS source FROM scannable WHERE scan_day = {RUN_DAY}),
selected AS (
    SELECT * FROM on_run_day
    UNION ALL
    SELECT *, 'look_back' FROM scannable ANTI JOIN on_run_day USING (device_id)
    WHERE scan_day BETWEEN {RUN_DAY} - 6 AND {RUN_DAY}
)"""

DAY_SCAN_WITH_FALLBACK = f"""WITH {_SELECTED_CTES}
SELECT device_id, scan_day, source, count(*) AS n_items FROM selected GROUP BY ALL"""

UPDATED_CTES = f"""{_SELECTED_CTES}, {STORED_DAYS_CTE},
added AS (SELECT * FROM averages SEMI JOIN selected USING (device_id, day) ANTI JOIN stored USING (device_id, day)),
updated AS (SELECT *, 'stored' AS origin FROM stored UNION ALL SELECT *, 'added' FROM added)"""

DAILY_UPDATE_JOB = f"WITH {UPDATED_CTES} SELECT * FROM updated"

DAILY_UPDATE_REPORT = f"""WITH {UPDATED_CTES},
accounts AS (
    SELECT device_id,
        coalesce((SELECT max(source) FROM selected WHERE device_id = devices.device_id), 'none') AS source,
        (SELECT count(*) FROM selected WHERE device_id = devices.device_id) AS n_items,
        (SELECT count(*) FROM selected WHERE device_id = devices.device_id AND outcome = 'valid') AS n_valid,
        (SELECT count(*) FROM stored WHERE device_id = devices.device_id) AS days_before,
        coalesce((SELECT list(day ORDER BY day) FROM added WHERE device_id = devices.device_id), []) AS added_days,
        (SELECT count(*) FROM updated WHERE device_id = devices.device_id) AS days_after
    FROM devices
)
SELECT *, CASE WHEN n_valid > 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
    CASE WHEN min(n_valid) OVER () > 0 THEN 'all' WHEN max(n_valid) OVER () = 0 THEN 'none' ELSE 'partial' END
        AS run_outcome
FROM accounts"""

REFRESHED_CTES = f"""{READINGS_CTE},
refreshed AS (
    SELECT device_id, day, {DAILY_MEANS}, day = {RUN_DAY} AS is_today
    FROM readings SEMI JOIN devices USING (device_id) WHERE ts >= {RUN_TIME} - INTERVAL 7 DAY
    GROUP BY device_id, day QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY day DESC) <= 4
)"""

RECENT_REFRESH_JOB = f"WITH {REFRESHED_CTES} SELECT * FROM refreshed"
