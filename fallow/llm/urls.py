"""Column expressions for parsing and canonicalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fallow.functions.text import ascii_lower, null_to_empty

# Captures the scheme, host, path and query of any string containing "://". The host includes any user name or port.
_URL = r"(?s)^(.*?)://([^/?#]*)([^?#]*)([^#]*)"


def _part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL, group)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``. Empty if null or no ``://``."""
    return ascii_lower(_part(url, 2))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``. Empty if null or no ``://``."""
    return _part(url, 3)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL (RFC 3986, section 6.2.3), or null if it has no host.

    Lowercases the scheme and host, removes the default port and the fragment, and replaces an empty path with ``/``.
    """
    origin = F.concat(ascii_lower(_part(url, 1)), F.lit("://"), url_host(url))
    origin = F.regexp_replace(
        origin, r"^(http://.*):(?:80)?$|^(https://.*):(?:443)?$", "$1$2"
    )
    path = F.regexp_replace(url_path(url), r"\A\z", "/")
    return F.when(url_host(url) != "", F.concat(origin, path, _part(url, 4)))
