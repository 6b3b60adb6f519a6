"""Reusable column expressions.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vhostwatch.functions import rules as R


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- text ------------------------------------------------------------------

def strip_one_trailing_slash(c) -> Column:
    """Remove exactly one trailing '/' (``https://a//`` becomes ``https://a/``)."""
    return F.regexp_replace(col_or(c), "/$", "")


def rlike(c, pattern: str) -> Column:
    """Regex test that treats a null input as no match."""
    return F.coalesce(col_or(c).rlike(pattern), F.lit(False))


def contains(c, literal: str) -> Column:
    """Literal substring test that treats a null input as no match."""
    return F.coalesce(F.contains(col_or(c), F.lit(literal)), F.lit(False))


def missing_list(tests: list[tuple[str, Column]]) -> Column:
    """Comma-separated names of the failing tests, in the given order."""
    return F.concat_ws(", ", *[F.when(~ok, F.lit(name)) for name, ok in tests])


def utf8_prefix(c, max_bytes: int) -> Column:
    """The longest prefix of ``c`` that fits in ``max_bytes`` UTF-8 bytes.

    A character cut in half at the boundary becomes U+FFFD instead of failing.
    """
    raw = F.substring(F.encode(col_or(c), "UTF-8"), 1, max_bytes)
    return F.make_valid_utf8(raw.cast("string"))


# --- hosts and paths -------------------------------------------------------

def target_host(c) -> Column:
    """Host of a URL: text after '://' up to the next '/' or ':', lower case."""
    return F.lower(F.regexp_extract(col_or(c), r"://([^/:]*)", 1))


def site_host(c) -> Column:
    """Host of a site directory: the component after '/var/www/vhosts/'."""
    return F.regexp_extract(col_or(c), r"^/var/www/vhosts/([^/]+)", 1)


def ancestors(c) -> Column:
    """All proper ancestor directories of an absolute path, shortest first.

    ``/a/b/c`` gives ``[/a, /a/b]``. Splitting on '/' and re-joining prefixes
    yields exactly the strings ``p`` for which the path starts with ``p + '/'``,
    so an equi-join on this list is the same as a prefix test, but it lets
    Spark hash-partition the join instead of running a nested loop.
    """
    parts = F.split(col_or(c), "/")
    n = F.size(parts)
    return F.when(n >= 3, F.transform(
        F.sequence(F.lit(2), n - 1),
        lambda k: F.array_join(F.slice(parts, 1, k), "/"),
    )).otherwise(F.array().cast("array<string>"))


def relative_to(path_col: str, base_col: str) -> Column:
    """Column ``path_col`` without the prefix ``base_col`` and the '/' after it."""
    return F.expr(f"substring({path_col}, length({base_col}) + 2)")


# --- setting values --------------------------------------------------------

def setting_status(c) -> Column:
    """Normalise a polled ASP.NET value to 'enabled', 'disabled' or null.

    Leading blanks and tabs are ignored; the rest must be exactly 'true' or
    'false' in any case. Trailing blanks, 'n/a', '1', empty and null are invalid.
    """
    v = F.lower(F.regexp_replace(col_or(c), r"^[ \t]+", ""))
    return (F.when(v == "true", F.lit(R.ENABLED))
            .when(v == "false", F.lit(R.DISABLED)))


def header_lines(c) -> Column:
    """Raw header text split at LF, one CR before each LF removed, blanks dropped."""
    lines = F.split(col_or(c), "\n")
    return F.filter(F.transform(lines, lambda s: F.regexp_replace(s, "\r\\z", "")),
                    lambda s: s != "")
