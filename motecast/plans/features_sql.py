"""DuckDB reference queries for ``plans.features``."""

from motecast.plans.inputs_sql import SERIES_CTE, STORED_DAYS_CTE, expand_template

FEATURE_NAMES = ("value", "mean3", "mean7")

GAS_SERIES = f"WITH {SERIES_CTE} SELECT * EXCLUDE (sample_count) FROM series"

CENTRED_ROLLING_MEANS = f"""WITH {SERIES_CTE},
widths AS (
    SELECT DISTINCT device_id, gas, day, position,
        unnest(CASE WHEN n_days // 2 >= 3 THEN [3, least(7, n_days // 2)] ELSE [least(3, n_days - 1)] END) AS width
    FROM series WHERE n_days > 1
),
reached AS (
    SELECT * REPLACE (unnest(generate_series(position - width // 2, position + (width - 1) // 2)) AS position)
    FROM widths
)
SELECT device_id, gas, reached.day, width, avg(value) AS rolling_mean
FROM reached JOIN series USING (device_id, gas, position) GROUP BY ALL"""

_ROLLING_MEANS_CTES = f"""{SERIES_CTE},
rolled AS (
    SELECT *, avg(value) OVER (PARTITION BY device_id, gas ORDER BY day ROWS 2 PRECEDING) AS mean3,
        avg(value) OVER (PARTITION BY device_id, gas ORDER BY day ROWS 6 PRECEDING) AS mean7
    FROM series
)"""

TRAILING_ROLLING_MEANS = f"WITH {_ROLLING_MEANS_CTES} SELECT device_id, gas, day, value, mean3, mean7 FROM rolled"

_SPLITS_CTES = """lengths AS (
    SELECT device_id, count(*)::INT AS n_days, least(30, n_days // 3) AS window_rows, n_days - window_rows AS n_samples,
        least(ceil(n_samples / 5), greatest(5, ceil(n_samples / 10)))::INT AS n_test, list(day ORDER BY day) AS days
    FROM stored GROUP BY device_id HAVING count(*) >= 14
),
splits AS (
    SELECT device_id, n_days, window_rows, n_samples, n_samples - n_test AS n_train, n_test,
        days[n_days - n_test + 1] AS first_test_day
    FROM lengths
)"""

HOLDOUT_SPLIT = f"WITH {STORED_DAYS_CTE}, {_SPLITS_CTES} SELECT * FROM splits"

# ``features`` has one row per series and day; ``samples`` keeps only the rows used as prediction targets.
FEATURES_CTES = f"""{_ROLLING_MEANS_CTES}, {_SPLITS_CTES},
with_means AS (
    SELECT *, {expand_template("avg(#) OVER whole AS #_mean", FEATURE_NAMES)}
    FROM rolled WINDOW whole AS (PARTITION BY device_id, gas) QUALIFY value_mean IS NOT NULL
),
with_spreads AS (
    SELECT *, {expand_template("stddev_pop(coalesce(#, #_mean)) OVER whole AS #_spread", FEATURE_NAMES)}
    FROM with_means WINDOW whole AS (PARTITION BY device_id, gas)
),
features AS (
    SELECT *, coalesce(value, value_mean) AS filled_value,
        {expand_template("CASE WHEN #_spread < 1e-9 THEN 0 ELSE #_spread END AS #_sd", FEATURE_NAMES)},
        {expand_template("CASE WHEN #_spread < 1e-9 THEN 1 ELSE #_spread END AS #_scale", FEATURE_NAMES)},
        {expand_template("(coalesce(#, #_mean) - #_mean) / #_scale AS z_#", FEATURE_NAMES)}
    FROM with_spreads
),
samples AS (
    SELECT features.*, window_rows, CASE WHEN day >= first_test_day THEN 'test' ELSE 'train' END AS split,
        list(filled_value) OVER earlier AS earlier_values,
        {expand_template("list(z_#) OVER earlier AS #_lags", FEATURE_NAMES)}
    FROM features JOIN splits USING (device_id)
    WINDOW earlier AS (PARTITION BY device_id, gas ORDER BY day ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY position > window_rows
)"""

_SCALER_TEMPLATE = """SELECT device_id, gas, '#' AS feature, (count(*) - count(#))::INT AS n_filled,
    max(#_mean) AS mean, max(#_sd) AS sd, max(#_scale) AS scale
FROM features GROUP BY device_id, gas"""

FEATURE_SCALERS = f"WITH {FEATURES_CTES} {expand_template(_SCALER_TEMPLATE, FEATURE_NAMES, ' UNION ALL ')}"

MODEL_FEATURES = f"WITH {FEATURES_CTES} SELECT device_id, gas, day, filled_value, z_value, z_mean3, z_mean7 FROM features"

LAG_WINDOWS = f"""WITH {FEATURES_CTES}
SELECT device_id, gas, day AS target_day, split, z_value AS target,
    {expand_template("#_lags[-window_rows:] AS #_lags", FEATURE_NAMES)}
FROM samples"""
