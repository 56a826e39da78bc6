"""Column expressions for extracting URL components, tolerant of malformed URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract

# Optional scheme and userinfo, host (IPv6 literal or hostname), port, then path and query.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^#]*)"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL or bare hostname, or an empty string if missing."""
    return lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Return a URL's path and query without the fragment, or an empty string if missing."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)
