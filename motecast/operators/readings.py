"""Parse, validate and flatten raw typed items into readings."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from motecast.functions.bits import pack_bitmask
from motecast.functions.literals import date_literal, timestamp_literal, utc_date
from motecast.functions.numbers import has_only_numeric_chars, is_finite
from motecast.functions.times import (
    format_file_date,
    parse_iso_date,
    parse_timestamp,
    utc_day,
)
from motecast.measures import MEASURE_ATTRIBUTES, MEASURES, REQUIRED_ATTRIBUTES
from motecast.operators.frames import (
    aggregate,
    with_pushdown_barrier,
    skew_join,
    with_columns,
)
from motecast.operators.ranking import get_values_at_ranks
from motecast.sinks.scratch import checkpoint

IS_VALID = "outcome = 'valid'"
NUM_LATEST_READINGS = 5000

_CUTOFF_SLOTS = 1 << 20
_PAYLOAD_DATE = "nullif(replace(payload.m.date.s, ':', '-'), '')"
_MISSING_ATTRIBUTES_BITMASK = pack_bitmask(
    f"payload.m.{name} IS NULL" for name in REQUIRED_ATTRIBUTES
)


def parse_receipt_times(raw_items: DataFrame) -> DataFrame:
    """Parse each item's ``received_at`` into a timestamp and a UTC date, both null if it is unparseable."""
    parsed = raw_items.selectExpr(
        "device_id", "received_at", f"{parse_timestamp('received_at')} AS ts"
    )
    return with_columns(parsed, day=utc_day("ts"))


def parse_items(raw_items: DataFrame) -> DataFrame:
    """Parse and validate raw items, in batch or streaming mode. No rows are dropped, and these columns are added:

    ``ts``            the receipt timestamp, or null.
    ``day``           its UTC date, falling back to the date prefix of an unparseable ``received_at``, else null.
    ``outcome``       the first match among no_payload, no_time, bad_time, bad_number and valid.
    ``absent``        a bitmask of the ``REQUIRED_ATTRIBUTES`` missing from the payload.
    ``payload_date``  the device-reported date, hyphen-separated; null if missing.
    measures          the reported values, null if missing. Like the date, they are only meaningful for valid items.
    """
    # Nested field access costs more than parsing, so extract each string once, up front.
    text_exprs = {
        f"{measure}_text": f"payload.m.{attribute}.n"
        for measure, attribute in MEASURE_ATTRIBUTES.items()
    }
    flattened = with_columns(
        raw_items,
        has_payload="payload.m IS NOT NULL",
        absent=_MISSING_ATTRIBUTES_BITMASK,
        payload_date=_PAYLOAD_DATE,
        **text_exprs,
    )
    parsed = with_columns(
        with_pushdown_barrier(flattened, "ts", parse_timestamp("received_at")),
        day=f"coalesce({utc_day('ts')}, {parse_iso_date('left(ltrim(received_at), 10)')})",
        **{measure: f"try_cast({measure}_text AS DOUBLE)" for measure in MEASURES},
    )
    all_measures_parsed = " AND ".join(
        f"({measure}_text IS NULL OR {is_finite(measure)})" for measure in MEASURES
    )
    outcome_expr = f"""CASE
        WHEN NOT has_payload THEN 'no_payload'
        WHEN received_at IS NULL OR received_at = '' THEN 'no_time'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN {all_measures_parsed} AND {has_only_numeric_chars(*text_exprs)} THEN 'valid'
        ELSE 'bad_number'
    END"""
    return with_pushdown_barrier(parsed, "outcome", outcome_expr).drop(
        "has_payload", *text_exprs
    )


def get_nullable_readings(items: DataFrame) -> DataFrame:
    """Return the valid items, leaving missing measures as null."""
    return items.where(IS_VALID)


def fill_reading_defaults(items: DataFrame) -> DataFrame:
    """Fill missing measures with 0 and add ``date_text`` for valid items. Invalid items get null in these columns."""
    fill_exprs = {measure: f"coalesce({measure}, 0D)" for measure in MEASURES}
    fill_exprs["date_text"] = f"coalesce(payload_date, {format_file_date('day')})"
    return with_columns(
        items,
        **{
            name: f"IF({IS_VALID}, {expression}, NULL)"
            for name, expression in fill_exprs.items()
        },
    )


def get_valid_readings(items: DataFrame) -> DataFrame:
    """Return ``device_id``, ``ts``, ``day`` and the measures (0 if missing) of valid items. Duplicates are kept."""
    measure_exprs = [f"coalesce({measure}, 0D) AS {measure}" for measure in MEASURES]
    return get_nullable_readings(items).selectExpr(
        "device_id", "ts", "day", *measure_exprs
    )


def filter_received_from_day(items: DataFrame, first_day: date) -> DataFrame:
    """Return the items received on or after ``first_day``.

    On ingested items this prunes partitions. On the raw feed, string comparisons drop older rows before
    parsing, since the date in ``received_at`` is within one day of its UTC date. The untrimmed comparison
    can be pushed down to Parquet, and also passes any string with unusual leading whitespace.
    """
    min_date = first_day - timedelta(days=1)
    pushdown_filter = f"received_at >= '{min_date}' OR received_at >= ' {min_date}' AND received_at < '!' OR received_at < ' !'"
    trimmed_filter = rf"btrim(received_at, ' \t\r\n') >= '{min_date}'"
    prefilter = f"(received_at IS NULL OR {pushdown_filter}) AND ({trimmed_filter}) IS NOT FALSE"
    return items.where(f"{prefilter} AND day >= {date_literal(first_day)}")


def filter_received_since(items: DataFrame, start: datetime) -> DataFrame:
    """Return the items received at or after ``start``."""
    return filter_received_from_day(items, utc_date(start)).where(
        f"ts >= {timestamp_literal(start)}"
    )


def get_latest_readings(
    readings: DataFrame, limit: int = NUM_LATEST_READINGS
) -> DataFrame:
    """Return each device's latest ``limit`` readings, including ties. Equal timestamps share a ``recency`` rank.

    Timestamps are ranked first, without the measures. Each device's cutoff is then broadcast to filter
    out older readings before the shuffle. Devices are hashed into a fixed number of slots to bound the
    broadcast size; devices in the same slot share the earliest of their cutoffs.
    """
    keys = ["device_id", "ts"]
    slot_expr = f"pmod(xxhash64(device_id), {_CUTOFF_SLOTS})"
    # Apply the null filter the joins would infer for some uses of the counts to all of them, so they share one scan.
    counts = aggregate(
        readings.where("device_id IS NOT NULL AND ts IS NOT NULL"),
        keys,
        "count(*) AS n",
    )
    latest_timestamps = get_values_at_ranks(
        counts,
        ["device_id"],
        "ts",
        "unix_seconds(ts) DIV 300",
        f"total - {limit - 1}",
        "total",
    )
    recency_ranks = checkpoint(
        latest_timestamps.selectExpr(
            *keys, "n", "CAST(total - below - n + 1 AS INT) AS recency"
        )
    )
    cutoffs = broadcast(
        aggregate(recency_ranks, [f"{slot_expr} AS slot"], "min(ts) AS cut_off")
    )
    candidates = (
        with_columns(readings, slot=slot_expr)
        .join(cutoffs, "slot")
        .where("ts >= cut_off")
        .drop("slot", "cut_off")
    )
    return skew_join(candidates, recency_ranks, recency_ranks, keys).selectExpr(
        *keys, "recency", *MEASURES
    )
