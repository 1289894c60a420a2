"""Reference queries for the parts of ``plans.models`` that can be expressed in SQL."""

from motecast.plans.features_sql import FEATURES_CTES

# Covers only the ``shared_network_training`` columns that don't depend on the trained model.
NETWORK_COHORTS = f"""WITH {FEATURES_CTES},
training AS (
    SELECT device_id, gas, window_rows, abs(z_value - value_lags[-1]) AS last_value_error,
        position - window_rows <= 4 * n_train // 5 AS is_fitted,
        CASE WHEN window_rows <= 10 THEN [32] WHEN window_rows < 20 THEN [32, 16] ELSE [64, 32] END AS units
    FROM samples JOIN splits USING (device_id, window_rows) WHERE split = 'train' AND value_sd > 0
)
SELECT units, min(window_rows) AS window_rows, count(DISTINCT (device_id, gas)) AS n_series,
    count(*) FILTER (is_fitted) AS n_fit_samples, count(*) FILTER (NOT is_fitted) AS n_validation_samples,
    avg(last_value_error) FILTER (NOT is_fitted) AS last_value_mae
FROM training GROUP BY units"""
