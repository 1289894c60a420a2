"""Parse the lines of typed-JSON dump files into items, and monitor them for schema drift."""

from pyspark.sql import DataFrame

from motecast import schemas
from motecast.functions.json_text import is_valid_json, parse_json_object
from motecast.functions.literals import build_named_struct, string_array_literal
from motecast.measures import MEASURE_ATTRIBUTES, MEASURES, TEXT_ATTRIBUTES
from motecast.operators.frames import aggregate, with_pushdown_barrier, with_columns
from motecast.operators.readings import IS_VALID, fill_reading_defaults, parse_items

_GENERIC_ITEM_SCHEMA = (
    "device_id struct<S string>, payload struct<M map<string, map<string, variant>>>"
)


def dump_items(lines: DataFrame) -> DataFrame:
    """Add each line's raw ``device_id``, ``received_at`` and ``payload``, which are null unless ``is_object``."""
    return with_pushdown_barrier(
        lines, "item", parse_json_object("line_text", schemas.TYPED_JSON_ITEM_SCHEMA)
    ).selectExpr(
        *lines.columns,
        "item IS NOT NULL AS is_object",
        "item.device_id.S AS device_id",
        "item.received_at.S AS received_at",
        f"CAST(item.payload AS {schemas.PAYLOAD_TYPE}) AS payload",
    )


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Parse and classify every dump line. Supports batch and streaming input.

    ``outcome`` is blank, corrupt, no_device, or the outcome from ``parse_items``. Valid lines contain
    the parsed reading; all others retain their raw text so that they can be fixed and reprocessed.
    """
    outcome = r"""CASE
        WHEN NOT is_object THEN IF(line_text RLIKE r'(?U)\S', 'corrupt', 'blank')
        WHEN device_id IS NULL OR device_id = '' THEN 'no_device'
        ELSE outcome
    END"""
    return fill_reading_defaults(
        with_columns(parse_items(dump_items(lines)), outcome=outcome)
    ).selectExpr(
        "file_path",
        "line_no",
        "outcome",
        *[
            f"IF({IS_VALID}, {name}, NULL) AS {name}"
            for name in ("device_id", "ts", "day")
        ],
        *MEASURES,
        f"IF({IS_VALID}, NULL, line_text) AS line_text",
    )


def summarize_dump_files(parsed_lines: DataFrame) -> DataFrame:
    """Summarize each dump file: loaded, quarantined and corrupt line counts, device count and time range."""
    by_device = aggregate(
        parsed_lines,
        ["file_path", "device_id"],
        f"count_if({IS_VALID}) AS n_loaded",
        f"count_if(NOT {IS_VALID}) AS n_quarantined",
        "count_if(outcome = 'corrupt') AS n_corrupt",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
    return aggregate(
        by_device,
        ["file_path"],
        *[
            f"sum({name}) AS {name}"
            for name in ("n_loaded", "n_quarantined", "n_corrupt")
        ],
        "count(device_id) AS n_devices",
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
    )


def _explode_attribute_tags(lines: DataFrame) -> DataFrame:
    """Return one row per line, ``attribute`` and ``type_tag``. Lines with duplicate keys use a slower fallback parser."""

    def build_tags_struct(device_id: str, attributes: str, keys_function: str) -> str:
        pairs = f"transform(coalesce({keys_function}(entry.value), array()), tag -> struct(entry.key AS attribute, tag))"
        distinct_pairs = f"array_distinct(flatten(transform(map_entries({attributes}), entry -> {pairs})))"
        return build_named_struct({"device_id": device_id, "pairs": distinct_pairs})

    primary_expr = build_tags_struct("item.device_id.S", "item.payload.M", "map_keys")
    raw_attributes = (
        "from_json(line_text, 'payload struct<M map<string, string>>').payload.M"
    )
    fallback_expr = build_tags_struct(
        "from_json(line_text, 'device_id struct<S string>').device_id.S",
        raw_attributes,
        "json_object_keys",
    )
    tags_expr = f"CASE WHEN item IS NOT NULL THEN {primary_expr} WHEN {is_valid_json('line_text')} THEN {fallback_expr} END"
    items = with_pushdown_barrier(
        lines, "item", parse_json_object("line_text", _GENERIC_ITEM_SCHEMA)
    )
    with_tags = with_pushdown_barrier(items, "found", tags_expr)
    return with_tags.selectExpr(
        "found.device_id", "inline(found.pairs) AS (attribute, type_tag)"
    )


def profile_payload_attributes(lines: DataFrame) -> DataFrame:
    """Count the items and devices that use each payload attribute and type tag in the dumps."""
    tags = _explode_attribute_tags(lines)
    by_device = aggregate(
        tags, ["attribute", "type_tag", "device_id"], "count(*) AS n_items"
    )
    profile = aggregate(
        by_device,
        ["attribute", "type_tag"],
        "sum(n_items) AS n_items",
        "count(device_id) AS n_devices",
    )
    is_expected = f"""type_tag = 'S' AND array_contains({string_array_literal(TEXT_ATTRIBUTES)}, attribute)
        OR type_tag = 'N' AND array_contains({string_array_literal(MEASURE_ATTRIBUTES.values())}, attribute)"""
    return with_columns(profile, expected=is_expected)
