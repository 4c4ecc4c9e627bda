"""Column expressions for parsing and canonicalising URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
    when,
)

from riskgrove.llm.frames import let

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
SCHEME_AND_HOST_PATTERN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"
DEFAULT_PORT_PATTERN = r"^(?:(http://.*):(?:80)?|(https://.*):(?:443)?)\z"

# Query parameters used only for traffic attribution.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"


def url_host(url: Column) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), ASCII lower-cased; empty if absent."""
    return _ascii_lower(
        coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if null or missing `://`."""
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 2), lit(""))


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lower-cases the scheme and host, removes any default port, fragment and tracking parameters,
    replaces an empty path with `/`, and sorts the remaining parameters.
    """

    def canonicalise(trimmed_url: Column) -> Column:
        origin = _ascii_lower(regexp_extract(trimmed_url, SCHEME_AND_HOST_PATTERN, 1))
        path = regexp_replace(url_path(trimmed_url), r"^\z", "/")
        parameters = split(regexp_extract(trimmed_url, r"^[^?#]*\?([^#]*)", 1), "&")
        filtered_parameters = F.filter(
            parameters, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN)
        )
        query = regexp_replace(
            array_join(sort_array(filtered_parameters), "&"), r"^(?=[\s\S])", "?"
        )
        normalised_url = concat(
            regexp_replace(origin, DEFAULT_PORT_PATTERN, "$1$2"), path, query
        )
        return when(trimmed_url.rlike(SCHEME_AND_HOST_PATTERN), normalised_url)

    return let(trim(url), canonicalise)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
