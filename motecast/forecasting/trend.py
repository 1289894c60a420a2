"""Trend forecast: last week's mean plus its slope. It needs no training, so it also serves as the fallback."""

from datetime import date

from pyspark.sql import DataFrame

from motecast.forecasting.horizon import FORECAST_STEPS_EXPR
from motecast.forecasting.metrics import build_error_aggregates
from motecast.functions.limits import Limits
from motecast.functions.literals import date_literal
from motecast.functions.numbers import array_sum
from motecast.measures import FORECAST_DAYS, GASES
from motecast.operators.frames import aggregate_by_gas, with_columns
from motecast.operators.history import DEVICE_DAY_WINDOW
from motecast.operators.series import SERIES_KEYS, select_daily_gases

TREND_ROWS = 7
NOISE_FRACTION = 0.05
DEFAULT_SEED = 42


def _build_trend_expr(base: str, trend: str, noise: str = "0D") -> str:
    # ``greatest`` ignores nulls, so a series with a null trend is forecast as 0.
    return f"greatest(0D, {base} + {trend} * step + {noise})"


def _build_noise_expr(seed: int) -> str:
    """Build Box-Muller noise from row key hashes. Unlike ``randn``, it is stable across partitioning and retries."""

    def build_uniform_expr(stream_id: int) -> str:
        return f"(shiftrightunsigned(xxhash64(device_id, gas, step, {seed}L, {stream_id}), 11) + 1) / pow(2, 53)"

    normal_expr = f"sqrt(-2 * ln({build_uniform_expr(0)})) * cos(2 * pi() * {build_uniform_expr(1)})"
    return f"IF(trend IS NOT NULL AND base > 0, {NOISE_FRACTION}D * base * {normal_expr}, 0D)"


def forecast_trend(
    series_df: DataFrame,
    limits: Limits,
    run_day: date | None = None,
    noise_seed: int | None = None,
) -> DataFrame:
    """Add ``method``, ``forecast``, ``base`` and ``trend`` columns to the output of ``collect_series_arrays``.

    ``base`` and ``trend`` are computed from the most recent rows. A series without history gets the
    default forecast for its gas for the days after ``run_day``. If ``noise_seed`` is set, Gaussian
    noise with a standard deviation of 5% of ``base`` is added to each trend value, and the samples
    are returned in the ``noise`` array.
    """
    window_size = f"least({TREND_ROWS}, nullif(n_days, 0))"
    trend_df = with_columns(
        with_columns(
            series_df,
            recent=f"array_compact(slice(value, -{window_size}, {window_size}))",
        ),
        base=f"try_divide({array_sum('recent')}, size(recent))",
        trend=f"(get(value, n_days - 1) - get(value, n_days - {window_size})) / {window_size}",
    )
    noise_expr = "0D" if noise_seed is None else _build_noise_expr(noise_seed)
    forecast_expr = f"IF(n_days = 0, {limits.default_forecast()}, {limits.clip_gas(_build_trend_expr('base', 'trend', 'draw'))})"
    return with_columns(
        with_columns(
            trend_df.drop("recent"),
            noise=f"transform({FORECAST_STEPS_EXPR}, step -> {noise_expr})",
        ),
        method="IF(n_days = 0, 'default', 'trend')",
        last_day=(
            f"coalesce(last_day, {date_literal(run_day)})" if run_day else "last_day"
        ),
        forecast=f"zip_with({FORECAST_STEPS_EXPR}, noise, (step, draw) -> {forecast_expr})",
    )


def trend_backtest(history_df: DataFrame, limits: Limits) -> DataFrame:
    """Backtest the trend forecast from every stored day and return error metrics per series and forecast step.

    Any day within the horizon is at most ``FORECAST_DAYS`` rows ahead, so ``lead`` avoids a self-join.
    """
    trailing_window = f"OVER ({DEVICE_DAY_WINDOW} ROWS {TREND_ROWS - 1} PRECEDING)"
    trend_exprs = {f"{gas}_base": f"avg({gas}) {trailing_window}" for gas in GASES}
    trend_exprs |= {
        f"{gas}_trend": f"({gas} - first({gas}) {trailing_window}) / n_recent"
        for gas in GASES
    }
    lead_exprs = [
        f"lead(present, {offset}) OVER ({DEVICE_DAY_WINDOW})"
        for offset in range(1, FORECAST_DAYS + 1)
    ]
    daily_df = with_columns(
        select_daily_gases(history_df),
        n_recent=f"count(*) {trailing_window}",
        present=f"struct(day, {', '.join(GASES)})",
    )
    origins_df = with_columns(
        daily_df, later=f"array({', '.join(lead_exprs)})", **trend_exprs
    )
    pairs_df = with_columns(
        with_columns(origins_df, later="explode(later)"),
        step="datediff(later.day, day)",
    )
    error_exprs = {
        gas: f"{limits.clip(gas, _build_trend_expr(f'{gas}_base', f'{gas}_trend'))} - later.{gas}"
        for gas in GASES
    }
    metrics_df = aggregate_by_gas(
        with_columns(pairs_df.where(f"step <= {FORECAST_DAYS}"), **error_exprs),
        ["device_id", "step"],
        lambda gas: {"n_scored": f"count({gas})", **build_error_aggregates(gas)},
    )
    return metrics_df.where("n_scored > 0").selectExpr(
        *SERIES_KEYS, "step", "n_scored", "mae", "rmse", "bias"
    )
