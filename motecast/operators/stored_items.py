"""Conversions between the parsed item schema and the schema of the ``items`` table.

Valid items are stored as flattened readings without their payload, and rejected items are stored as
received. Flattening fills nulls with zeros and a default date, so the ``unsent`` bitmask records which
values were filled. With ``unsent`` and ``absent``, every feed quality check can run against the table,
so the raw feed files can be expired.
"""

from pyspark.sql import DataFrame

from motecast.functions.bits import pack_bitmask, has_bit
from motecast.measures import MEASURES
from motecast.operators.frames import with_columns
from motecast.operators.readings import IS_VALID, fill_reading_defaults

# Maps each parsed column that gets a default to its stored column. The order defines the bit positions.
_FILLED_COLUMNS = {"payload_date": "date_text"} | {
    measure: measure for measure in MEASURES
}


def to_stored_schema(items: DataFrame) -> DataFrame:
    """Convert the output of ``parse_items`` to the ``items`` table schema."""
    flagged_df = with_columns(
        items, unsent=pack_bitmask(f"{name} IS NULL" for name in _FILLED_COLUMNS)
    )
    raw_column_exprs = {
        name: f"IF({IS_VALID}, NULL, {name})" for name in ("received_at", "payload")
    }
    return with_columns(fill_reading_defaults(flagged_df), **raw_column_exprs)


def to_parsed_schema(stored_df: DataFrame) -> DataFrame:
    """Convert stored rows to the ``parse_items`` schema. ``received_at`` and ``payload`` are null for valid items."""
    restore_null_exprs = {
        name: f"IF({has_bit('unsent', bit)}, NULL, {stored_name})"
        for bit, (name, stored_name) in enumerate(_FILLED_COLUMNS.items())
    }
    return with_columns(stored_df, **restore_null_exprs).drop("unsent", "date_text")
