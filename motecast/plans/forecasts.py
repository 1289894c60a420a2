"""Plans for training-free forecasts, forecast method selection and the AR(1) baseline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from motecast.forecasting import autoregression, planning, trend
from motecast.forecasting.horizon import explode_forecast_steps
from motecast.forecasting.linear import LINEAR
from motecast.forecasting.metrics import holdout_metrics
from motecast.functions.literals import utc_date
from motecast.operators.features import with_model_inputs
from motecast.operators.frames import filter_registered_devices
from motecast.operators.series import FEATURES, VALUE_ONLY, collect_series_arrays
from motecast.plans.inputs import DEFAULT_RUN_TIME, FleetInputs


def retrain_decision(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Flag devices for retraining if they were never trained or were last trained at least four days ago."""
    inputs = FleetInputs(spark, data_dir)
    return planning.with_retrain_decision(
        inputs.devices.select("device_id"), inputs.training_log, run_time
    )


def forecast_method_plan(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Select the forecast method for each registered device and gas: default, trend, saved model or new model."""
    inputs = FleetInputs(spark, data_dir)
    series_df = filter_registered_devices(
        collect_series_arrays(inputs.days, devices=inputs.devices), inputs.devices
    )
    decisions_df = planning.with_retrain_decision(
        series_df, inputs.training_log, run_time
    )
    plan_df = planning.method_plan(decisions_df, LINEAR, inputs.saved_models)
    return plan_df.selectExpr(
        "device_id", "gas", "n_days", "retrain", "model_usable", "method", "window_rows"
    )


def trend_forecast(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Forecast four days per device and gas from the last week's level and trend, falling back to defaults."""
    inputs = FleetInputs(spark, data_dir)
    series_df = collect_series_arrays(inputs.history, devices=inputs.devices)
    return explode_forecast_steps(
        trend.forecast_trend(series_df, inputs.limits, utc_date(run_time)), "method"
    )


def trend_forecast_with_noise(
    spark: SparkSession, data_dir: str, *, seed: int = trend.DEFAULT_SEED
) -> DataFrame:
    """Return the trend forecast with seeded random noise scaled to 5% of the level."""
    inputs = FleetInputs(spark, data_dir)
    forecasts_df = trend.forecast_trend(
        collect_series_arrays(inputs.history), inputs.limits, noise_seed=seed
    )
    return explode_forecast_steps(
        forecasts_df, "base", "trend", "noise[step - 1] AS noise"
    )


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend forecast from every historical day and return error metrics by series and horizon."""
    inputs = FleetInputs(spark, data_dir)
    return trend.trend_backtest(inputs.history, inputs.limits)


def saved_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four days for each series that has a usable saved model."""
    inputs = FleetInputs(spark, data_dir)
    return explode_forecast_steps(
        planning.saved_model_forecasts(
            inputs.vectors(), LINEAR, inputs.saved_models, inputs.limits
        )
    )


def forecast_fallback_cascade(
    spark: SparkSession, data_dir: str, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Forecast every registered device without training, falling back from saved model to trend to default."""
    inputs = FleetInputs(spark, data_dir)
    series_df = filter_registered_devices(
        collect_series_arrays(inputs.history, FEATURES, inputs.devices), inputs.devices
    )
    plan_df = planning.plan_without_training(
        with_model_inputs(series_df), LINEAR, inputs.saved_models
    )
    return explode_forecast_steps(
        planning.planned_forecasts(plan_df, LINEAR, inputs.limits, utc_date(run_time)),
        "method",
    )


def ar1_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each series with enough history and forecast four days."""
    inputs = FleetInputs(spark, data_dir)
    return explode_forecast_steps(
        autoregression.forecast_ar1(inputs.vectors(VALUE_ONLY), inputs.limits),
        "slope",
        "intercept",
    )


def ar1_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 for each series' AR(1) model on its holdout set."""
    return holdout_metrics(
        autoregression.predict_ar1_holdout(
            FleetInputs(spark, data_dir).vectors(VALUE_ONLY)
        )
    )


def forecast_method_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare last-value, trend and AR(1) forecasts on each series' holdout set and report the best method."""
    return autoregression.compare_forecast_methods(
        FleetInputs(spark, data_dir).vectors(VALUE_ONLY)
    )
