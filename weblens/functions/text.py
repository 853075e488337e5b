"""Argument trimming, ASCII case folding and SQL-style search patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of lines and request arguments:
# space, tab, LF, CR, NUL and vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_FOLD = str.maketrans(_UPPER, _LOWER)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_chars(c: Column | str) -> Column:
    """Strip :data:`TRIM_CHARS` from both ends; other Unicode white space stays."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def trim_arg(c: Column | str) -> Column:
    """A request argument as the application reads it: trimmed, missing read as empty."""
    return F.coalesce(trim_chars(c), F.lit(""))


def trim_text(value: str | None) -> str:
    """Python form of :func:`trim_arg` for a single argument."""
    return (value or "").strip(TRIM_CHARS)


def ascii_lower(c: Column | str) -> Column:
    """Lower-case A-Z only; non-ASCII letters are left as they are."""
    return F.translate(_col(c), _UPPER, _LOWER)


def fold_term(term: str) -> str:
    """Python form of :func:`ascii_lower`."""
    return term.translate(_FOLD)


def like_contains_pattern(term: str) -> str:
    """LIKE pattern matching text that contains ``term`` (already folded).

    ``%`` and ``_`` in the term stay wildcards; a backslash is an ordinary
    character, so it is escaped for Spark's LIKE (whose escape is ``\\``).
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def like_contains_pattern_col(term: Column) -> Column:
    """Column form of :func:`like_contains_pattern` for terms held in a column."""
    return F.concat(F.lit("%"), F.replace(term, F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def matches_search(term: str, request: Column | str = "request", param: Column | str = "param") -> Column:
    """Rows whose path or query string contains ``term``.

    Case is folded for A-Z only, ``%`` and ``_`` are wildcards, ``\\`` is
    literal, and a NULL column never matches. An empty term matches every row.
    """
    folded = fold_term(term)
    if folded == "":
        return F.lit(True)
    if "%" not in folded and "_" not in folded:
        return F.coalesce(ascii_lower(request).contains(folded), F.lit(False)) | F.coalesce(
            ascii_lower(param).contains(folded), F.lit(False)
        )
    pattern = F.lit(like_contains_pattern(folded))
    return F.coalesce(F.like(ascii_lower(request), pattern), F.lit(False)) | F.coalesce(
        F.like(ascii_lower(param), pattern), F.lit(False)
    )


def parse_status_arg(value: str | None) -> int | None:
    """A status argument as a number: trimmed, optional sign and ASCII digits; else None."""
    text = trim_text(value)
    body = text[1:] if text[:1] in "+-" else text
    if body and body.isascii() and body.isdigit():
        return int(text)
    return None


STATUS_ARG_PATTERN = r"^[+-]?[0-9]+\z"
