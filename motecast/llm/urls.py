"""Column expressions that extract the host and site section from a URL."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

_URL_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*(?:/+([^/?#]+)/)?"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return nullif(regexp_extract(lower(url), _URL_PATTERN, 1), lit(""))


def extract_section(url: Column | str) -> Column:
    """Return the first directory of the path in lowercase, or an empty string for a root-level page."""
    return regexp_extract(lower(url), _URL_PATTERN, 2)
