"""Reference SQL queries for the deterministic results of ``plans.forecasts``."""

from motecast.plans.features_sql import FEATURE_NAMES, FEATURES_CTES
from motecast.plans.inputs_sql import (
    GASES_AND_STEPS_CTE,
    RUN_DAY,
    RUN_TIME,
    SERIES_CTE,
    LAST_TRAINED_CTE,
    clip_to_limits,
    expand_template,
)

_RETRAIN_DECISIONS_CTES = f"""{LAST_TRAINED_CTE},
decisions AS (
    SELECT device_id, last_trained, floor((epoch_us({RUN_TIME}) - epoch_us(last_trained)) / 86400e6)::INT AS days_since,
        coalesce(days_since >= 4, true) AS retrain
    FROM devices LEFT JOIN trainings USING (device_id)
)"""

RETRAIN_DECISION = f"WITH {_RETRAIN_DECISIONS_CTES} SELECT * FROM decisions"

_USABLE_MODELS_CTES = """series_sizes AS (
    SELECT device_id, gas, count(*)::INT AS n, count(value) AS n_values FROM series GROUP BY ALL
),
usable AS (
    SELECT saved_models.*, len(value_weights)::INT AS w
    FROM saved_models JOIN series_sizes USING (device_id, gas)
    WHERE isfinite(bias) AND w BETWEEN 1 AND least(30, n - 1) AND len(mean3_weights) = w AND len(mean7_weights) = w
        AND len([x FOR x IN value_weights || mean3_weights || mean7_weights IF isfinite(x)]) = 3 * w
)"""

FORECAST_METHOD_PLAN = f"""WITH {SERIES_CTE}, {_RETRAIN_DECISIONS_CTES}, {_USABLE_MODELS_CTES}, {GASES_AND_STEPS_CTE}
SELECT device_id, gas, coalesce(n, 0) AS n_days, retrain, w IS NOT NULL AS model_usable,
    CASE WHEN n IS NULL THEN 'default' WHEN n < 14 OR n_values = 0 THEN 'trend'
        WHEN NOT retrain AND n >= 20 AND model_usable THEN 'saved' ELSE 'fit' END AS method,
    CASE method WHEN 'saved' THEN w WHEN 'fit' THEN least(30, n // 3) END AS window_rows
FROM (SELECT * FROM decisions, gases) LEFT JOIN series_sizes USING (device_id, gas)
    LEFT JOIN usable USING (device_id, gas)"""

# Rolling-origin trend forecast: each row of ``series`` is treated as the last observation.
TREND_REPLAY_CTES = f"""{GASES_AND_STEPS_CTE},
lines AS (
    SELECT *, avg(value) OVER week AS base, (value - first_value(value) OVER week) / count(*) OVER week AS trend
    FROM series WINDOW week AS (PARTITION BY device_id, gas ORDER BY day ROWS 6 PRECEDING)
),
replayed AS (
    SELECT device_id, gas, step, day + step AS forecast_day, n_days, position, {clip_to_limits("unclipped")} AS value
    FROM (
        SELECT *, CASE WHEN base + trend * step > 0 THEN base + trend * step ELSE 0 END AS unclipped FROM lines, steps
    ) LEFT JOIN measure_limits ON measure = gas
)"""

TRENDS_CTES = f"""{TREND_REPLAY_CTES},
trends AS (
    SELECT device_id, gas, step, forecast_day, 'trend' AS method, value FROM replayed WHERE position = n_days
    UNION ALL
    SELECT device_id, gas, step, {RUN_DAY} + step, 'default', coalesce(default_forecast, 50)
    FROM devices ANTI JOIN series USING (device_id), steps, gases LEFT JOIN measure_limits ON measure = gas
)"""

TREND_FORECAST = f"WITH {SERIES_CTE}, {TRENDS_CTES} SELECT * FROM trends"

TREND_BACKTEST = f"""WITH {SERIES_CTE}, {TREND_REPLAY_CTES},
errors AS (
    SELECT device_id, gas, step, replayed.value - actual AS error
    FROM replayed JOIN (SELECT device_id, gas, day AS forecast_day, value AS actual FROM series)
        USING (device_id, gas, forecast_day)
    WHERE actual IS NOT NULL
)
SELECT device_id, gas, step, count(*) AS n_scored, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    avg(error) AS bias
FROM errors GROUP BY ALL"""

_NEXT_STANDARDISED_TEMPLATE = (
    "#_rows[2:] || [(list_avg(path[-{rows}:]) - #_mean) / #_scale] AS #_rows"
)

_SAVED_FORECAST_CTES = f"""{FEATURES_CTES}, {_USABLE_MODELS_CTES},
states AS (
    SELECT device_id, gas, 0 AS step, max(day) AS last_day, list(filled_value ORDER BY day) AS path,
        max(value_sd) AS value_sd, max(bias) AS bias,
        {expand_template("max(#_mean) AS #_mean, max(#_scale) AS #_scale, max(#_weights) AS #_weights", FEATURE_NAMES)},
        {expand_template("list(z_# ORDER BY day)[-max(w):] AS #_rows", FEATURE_NAMES)}
    FROM features JOIN usable USING (device_id, gas) WHERE n_days >= 20 GROUP BY device_id, gas
    UNION ALL
    SELECT * REPLACE (
        step + 1 AS step,
        {", ".join(expand_template(_NEXT_STANDARDISED_TEMPLATE.format(rows=n), [name]) for name, n in zip(FEATURE_NAMES, (1, 3, 7)))}
    )
    FROM (
        SELECT * REPLACE (path || [value_mean + CASE WHEN value_sd = 0 THEN 0 ELSE value_scale * (
            bias + {expand_template("list_dot_product(#_weights, #_rows)", FEATURE_NAMES, " + ")}
        ) END] AS path)
        FROM states WHERE step < 4
    )
),
saved AS (
    SELECT device_id, gas, step, last_day + step AS forecast_day, {clip_to_limits("path[-1]")} AS value
    FROM states LEFT JOIN measure_limits ON measure = gas WHERE step > 0
)"""

SAVED_MODEL_FORECAST = f"WITH RECURSIVE {_SAVED_FORECAST_CTES} SELECT * FROM saved"

FORECAST_FALLBACK_CASCADE = f"""WITH RECURSIVE {_SAVED_FORECAST_CTES}, {TRENDS_CTES}
SELECT * FROM (
    SELECT * FROM trends ANTI JOIN saved USING (device_id, gas)
    UNION ALL SELECT device_id, gas, step, forecast_day, 'saved', value FROM saved
) SEMI JOIN devices USING (device_id)"""

_LINEAR_FIT_EXPRS = """CASE WHEN stddev_pop(previous) < 1e-9 THEN 0 ELSE regr_slope(filled_value, previous) END AS slope,
        avg(filled_value) - slope * avg(previous) AS intercept"""

AR1_FORECAST = f"""WITH RECURSIVE {FEATURES_CTES},
pairs AS (
    SELECT *, lag(filled_value) OVER (PARTITION BY device_id, gas ORDER BY day) AS previous
    FROM features WHERE n_days >= 14 QUALIFY previous IS NOT NULL
),
paths AS (
    SELECT device_id, gas, 0 AS step, max(day) AS last_day, {_LINEAR_FIT_EXPRS}, arg_max(filled_value, day) AS prediction
    FROM pairs GROUP BY device_id, gas
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, intercept + slope * prediction AS prediction) FROM paths WHERE step < 4
)
SELECT device_id, gas, step, last_day + step AS forecast_day, slope, intercept, {clip_to_limits("prediction")} AS value
FROM paths LEFT JOIN measure_limits ON measure = gas WHERE step > 0"""

_HOLDOUT_CTES = f"""{FEATURES_CTES},
pairs AS (SELECT *, earlier_values[-1] AS previous FROM samples),
fitted AS (SELECT device_id, gas, {_LINEAR_FIT_EXPRS} FROM pairs WHERE split = 'train' GROUP BY device_id, gas),
held_out AS (
    SELECT *, intercept + slope * previous - filled_value AS error
    FROM pairs JOIN fitted USING (device_id, gas) WHERE split = 'test'
)"""

AR1_HOLDOUT_METRICS = f"""WITH {_HOLDOUT_CTES}
SELECT device_id, gas, count(*)::INT AS n_test, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    CASE WHEN stddev_pop(filled_value) >= 1e-9 THEN 1 - sum(error * error) / (var_pop(filled_value) * count(*))
        WHEN rmse < 1e-9 THEN 1 ELSE 0 END AS r2
FROM held_out GROUP BY device_id, gas"""

FORECAST_METHOD_CONTEST = f"""WITH {_HOLDOUT_CTES},
scores AS (
    SELECT device_id, gas, avg(abs(previous - filled_value)) AS mae_last,
        avg(abs(greatest(0, list_avg(earlier_values[-7:]) + (previous - earlier_values[-7]) / 7) - filled_value))
            AS mae_trend,
        avg(abs(error)) AS mae_ar1
    FROM held_out GROUP BY device_id, gas
)
SELECT *, CASE WHEN mae_last - least(mae_trend, mae_ar1) <= 1e-9 THEN 'last'
    WHEN mae_trend - mae_ar1 <= 1e-9 THEN 'trend' ELSE 'ar1' END AS best_method
FROM scores"""
