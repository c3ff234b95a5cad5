"""Text splitting expressions (JVM-side, no Python in the plan)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: Column | str, sep: str = " ") -> Column:
    """Split on one separator character the way a JVM ``String.split`` does.

    Leading and inner empty tokens are kept and trailing empty ones dropped;
    an empty string gives one empty token and a string made only of the
    separator gives none. Nothing is trimmed, folded or normalized. Spark's
    own ``split`` keeps trailing empties, so they are cut off first.
    """
    s = _col(line)
    trimmed = _rstrip(s, sep)
    return (F.when(s == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, _escape(sep), -1)))


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds only, keeping every piece (a trailing feed gives
    a last empty line; a carriage return stays in its line)."""
    return F.split(_col(text), "\n", -1)


def is_blank(line: Column | str, sep: str = " ") -> Column:
    """True for an empty line or one made only of the separator."""
    return _rstrip(_col(line), sep) == ""


def token_count(line: Column | str, sep: str = " ") -> Column:
    """Number of tokens ``split_tokens`` gives, without building them."""
    return F.size(split_tokens(line, sep))


def _rstrip(s: Column, sep: str) -> Column:
    # Spark's rtrim removes only U+0020, which is exactly the space separator.
    if sep == " ":
        return F.rtrim(s)
    return F.regexp_replace(s, _escape(sep) + "+\\z", "")


def _escape(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    return "\\" + sep if sep in ".^$*+?()[]{}|\\" else sep
