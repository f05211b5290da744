"""Column expressions for parsing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH_REGEX = "://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_REGEX, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_REGEX, 2)
