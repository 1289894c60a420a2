"""SQL expressions for parsing, validating and rounding numbers."""

# Smaller differences are floating-point noise: a spread below this counts as zero, and a gap as a tie.
TOLERANCE = 1e-9

_INFINITY = "CAST('inf' AS DOUBLE)"


def is_finite(value: str) -> str:
    """Check that a double is not null, NaN or infinite. The result is never null."""
    return f"coalesce(abs({value}) < {_INFINITY}, false)"


def all_finite(values: str) -> str:
    """Check whether every element of an array is finite."""
    return f"forall({values}, number -> {is_finite('number')})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def has_only_numeric_chars(*texts: str) -> str:
    """Check whether the strings contain only digits, signs, decimal points, exponent letters and spaces.

    Spark's cast also accepts ``1f``, ``0x1p3`` and ``NaN``; restricted to these characters, it accepts only
    decimal numbers. One pass over a row's concatenated strings is far cheaper than a full regex for each.
    """
    return rf"concat_ws('', {', '.join(texts)}) RLIKE r'^[0123456789eE+. -]*\z'"


def parse_number(text: str) -> str:
    """Parse a finite decimal string as a double, or return null. Allows a sign, exponent and surrounding spaces."""
    parsed = f"try_cast(IF({has_only_numeric_chars(text)}, {text}, NULL) AS DOUBLE)"
    return f"nullif(nullif({parsed}, {_INFINITY}), -{_INFINITY})"


def round_to_hundredths(value: str) -> str:
    """Round to two decimal places using half-even rounding.

    A value within ``TOLERANCE`` of a midpoint is snapped to it, so a rounded mean doesn't depend
    on the summation order across the cluster.
    """
    scaled = f"({value}) * 100"
    nearest_half = f"rint({scaled} * 2) / 2"
    snapped = f"IF(abs({scaled} - {nearest_half}) <= {TOLERANCE} * 100, {nearest_half}, {scaled})"
    # Doubles of magnitude 1e15 or more can't resolve hundredths. Adding zero normalizes -0.0 to 0.0.
    return f"IF(abs({value}) < 1e15, rint({snapped}) / 100 + 0D, {value})"


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Divide if the denominator is positive; otherwise return 0."""
    return f"IF({denominator} > 0, {numerator} / {denominator}, 0D)"


def array_sum(values: str) -> str:
    """Sum an array of doubles."""
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def dot_product(left: str, right: str) -> str:
    """Compute the dot product of two equal-length arrays of doubles."""
    return array_sum(f"zip_with({left}, {right}, (a, b) -> a * b)")
