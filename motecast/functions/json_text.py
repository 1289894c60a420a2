"""SQL expressions for strict JSON parsing and for JSON serialization."""


def parse_json_object(text: str, schema: str) -> str:
    """Parse a single well-formed JSON object into a struct with ``schema``; any other input yields null.

    Field names are case-sensitive. A missing or mistyped field becomes null without affecting the
    other fields; ``from_json`` can't distinguish that case from truncated input. Spark treats an
    object with duplicate keys as malformed, unless ``spark.sql.variant.allowDuplicateKeys`` is set.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the input
    is wrapped in a two-element array with its own hash as a sentinel: the parser finds the sentinel
    at index 1 only if the input is exactly one value.
    """
    sentinel = f"hash({text})"
    parsed = f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))"
    is_single_value = f"try_variant_get({parsed}, '$[1]', 'int') = {sentinel}"
    return f"IF({is_single_value}, try_variant_get({parsed}, '$[0]', 'struct<{schema}>'), NULL)"


def is_valid_json(text: str) -> str:
    """Check whether a string is exactly one JSON value. Unlike ``parse_json_object``, this accepts duplicate keys."""
    sentinel = f"CAST(hash({text}) AS STRING)"
    strict_options = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
    return f"get(from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', map({strict_options})), 1) <=> {sentinel}"


def to_json_line(struct: str) -> str:
    """Serialize a struct as single-line JSON. Null fields are omitted; null array elements are kept."""
    return f"to_json({struct}, map('ignoreNullFields', 'true'))"
