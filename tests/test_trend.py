"""Test the trend forecast and its seeded noise."""

from datetime import date

import numpy as np
import pytest
from motecast.forecasting.horizon import explode_forecast_steps
from motecast.forecasting.trend import forecast_trend
from motecast.functions.limits import STANDARD_LIMITS
from motecast.operators.series import collect_series_arrays
from tests.builders import RUN_DAY, make_daily_rows, days_of, generate_gas_series
from tests.comparison import rows_of

pytestmark = pytest.mark.usefixtures("spark")


def test_trend_extrapolates_from_last_seven_rows():
    pm25 = [999.0, 51.05, 70.45, 73.81, 75.5, 66.19, 72.78, 50.46]
    falling = [1.0, 70.0, 0.0, None, 0.0, 0.0, 0.0, 0.0]
    first_missing = [5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0]
    at_limit = [0.0] * 2 + [50.0] * 6
    daily_df = days_of(
        make_daily_rows(
            "n",
            date(2024, 2, 27),
            pm25=pm25,
            pm10=falling,
            o3=first_missing,
            co=at_limit,
        )
    )
    forecasts = {
        row.gas: row
        for row in forecast_trend(
            collect_series_arrays(daily_df), STANDARD_LIMITS, RUN_DAY
        ).collect()
    }
    assert forecasts["pm25"].forecast == pytest.approx(
        [65.664286, 65.58, 65.495714, 65.411429]
    )
    assert forecasts["pm25"].last_day == date(2024, 2, 27)
    assert forecasts["pm10"].forecast == pytest.approx([70 / 6 - 10, 0, 0, 0])
    assert forecasts["o3"].forecast == forecasts["so2"].forecast == [0, 0, 0, 0]
    assert forecasts["co"].forecast == pytest.approx([50, 50, 50, 50])


def test_noise_is_normal_independent_and_deterministic_per_seed():
    daily_df = days_of(
        *[make_daily_rows(f"n{n}", **generate_gas_series(2, n)) for n in range(300)],
        make_daily_rows("zero", pm25=[0.0]),
    )

    def forecast_with_noise(df, seed):
        forecasts_df = forecast_trend(
            collect_series_arrays(df), STANDARD_LIMITS, noise_seed=seed
        )
        return explode_forecast_steps(
            forecasts_df, "base", "trend", "noise[step - 1] AS noise"
        )

    steps_pdf = (
        forecast_with_noise(daily_df, 42).orderBy("device_id", "gas", "step").toPandas()
    )
    noisy_pdf = steps_pdf[steps_pdf.device_id != "zero"]
    zero_pdf = steps_pdf[steps_pdf.device_id == "zero"]
    z_scores = (noisy_pdf.noise / (0.05 * noisy_pdf.base)).to_numpy()
    tolerance = 5 / np.sqrt(len(z_scores))
    assert abs(z_scores.mean()) < tolerance and abs(z_scores.std() - 1) < tolerance
    assert abs((np.abs(z_scores) < 1).mean() - 0.6827) < tolerance / 2
    assert all(
        abs(np.corrcoef(z_scores[:-lag], z_scores[lag:])[0, 1]) < tolerance
        for lag in (1, 4, 28)
    )
    assert np.allclose(
        noisy_pdf.value,
        np.maximum(
            0, noisy_pdf.base + noisy_pdf.trend * noisy_pdf.step + noisy_pdf.noise
        ),
    )
    assert not zero_pdf.noise.any() and not zero_pdf.value.any()
    assert (
        rows_of(forecast_with_noise(daily_df.repartition(5), 42))
        == rows_of(forecast_with_noise(daily_df, 42))
        != rows_of(forecast_with_noise(daily_df, 43))
    )
