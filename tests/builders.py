"""Building small inputs. The devices and values built here are made up."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motecast import schemas
from motecast.functions.limits import STANDARD_LIMITS
from motecast.measures import GASES, MEASURE_LABELS, TEXT_ATTRIBUTES
from motecast.operators.readings import parse_items, get_valid_readings

RUN_TIME = datetime(2024, 3, 6, 12, tzinfo=UTC)
RUN_DAY = RUN_TIME.date()

LIMIT_ROWS = [
    {
        "measure": measure,
        "label": MEASURE_LABELS[measure],
        "lo": lo,
        "hi": hi,
        "default_forecast": STANDARD_LIMITS.default_forecasts.get(measure),
    }
    for measure, (lo, hi) in STANDARD_LIMITS.ranges.items()
]


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """``rows`` as a table of ``schema``, which may be the name of an input table. Missing keys are null."""
    fields = StructType.fromDDL(schemas.INPUT_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(rows, to_arrow_schema(fields))


def make_df(schema: str, rows: list[dict]) -> DataFrame:
    """Like ``arrow_table``, but as a DataFrame."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def add_parquet_file(folder: Path, table: str, rows: list[dict]) -> Path:
    """Add one more Parquet file to an input table, and return it."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    file = path / f"part-{len(list(path.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table, rows), file)
    return file


def write_input_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write all input tables. The limits are the standard ones and the other tables empty, unless given."""
    for table in schemas.INPUT_SCHEMAS:
        add_parquet_file(
            folder,
            table,
            tables.get(table, LIMIT_ROWS if table == "measure_limits" else []),
        )
    return folder


def item(device_id: str, received_at: str | datetime | None, **attributes) -> dict:
    """A raw item. An attribute given as None came with another type tag."""
    payload = {
        name: {
            "s" if name in TEXT_ATTRIBUTES else "n": (
                None if value is None else str(value)
            )
        }
        for name, value in attributes.items()
    }
    text = (
        f"{received_at:%Y-%m-%dT%H:%M:%S.%f}000Z"
        if isinstance(received_at, datetime)
        else received_at
    )
    return {"device_id": device_id, "received_at": text, "payload": {"m": payload}}


def make_items_df(*rows: dict) -> DataFrame:
    """Raw items, parsed."""
    return parse_items(make_df("raw_readings", list(rows)))


def make_readings_df(*rows: dict) -> DataFrame:
    """The valid readings among raw items."""
    return get_valid_readings(make_items_df(*rows))


def make_devices_df(*ids: str) -> DataFrame:
    """Registered devices without names."""
    return make_df("devices", [{"device_id": each} for each in ids])


def make_daily_rows(
    device_id: str, last_day: date = RUN_DAY - timedelta(days=1), **series: list
) -> list[dict]:
    """Stored days that end on ``last_day``, from equally long lists of values by column."""
    n_days = len(next(iter(series.values())))
    return [
        {
            "device_id": device_id,
            "day": last_day - timedelta(days=n_days - 1 - at),
            "sample_count": 10,
        }
        | {name: values[at] for name, values in series.items()}
        for at in range(n_days)
    ]


def days_of(*devices: list[dict]) -> DataFrame:
    """The ``day_rows`` of several devices as one table."""
    return make_df(schemas.DAILY_SCHEMA, [row for rows in devices for row in rows])


def to_history_lines(rows: list[dict]) -> list[dict]:
    """``day_rows`` as the lines of daily files."""
    return [
        {"line_no": number, "date_text": f"{row['day']:%d-%m-%Y}"} | row
        for number, row in enumerate(rows, 2)
    ]


def generate_gas_series(n_days: int, seed: int) -> dict[str, list[float]]:
    """For each gas, values around 20 that remember the day before, as real air does."""
    rng = np.random.default_rng(seed)
    series = {}
    for gas in GASES:
        level, series[gas] = 0.0, []
        for shock in rng.normal(0, 3, n_days):
            level = 0.6 * level + shock
            series[gas].append(round(20 + float(level), 2))
    return series


def make_model_row(device_id: str, gas: str, rows: int, **overrides) -> dict:
    """A stored linear model with ``rows`` small weights per feature."""
    rng = np.random.default_rng(rows)
    weights = {
        f"{name}_weights": rng.normal(0, 0.1, rows).tolist()
        for name in ("value", "mean3", "mean7")
    }
    saved_at = RUN_TIME - timedelta(days=2)
    return {
        "device_id": device_id,
        "gas": gas,
        "saved_at": saved_at,
        "bias": 0.1,
        **weights,
        **overrides,
    }
