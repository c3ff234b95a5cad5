"""Parsing of stamped counter payloads ``<counter>_<epoch ms>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BIGINT_MAX = "9223372036854775807"


def _fits_bigint(digits: Column) -> Column:
    """True when an ASCII-digit string is at most the BIGINT maximum."""
    stripped = F.regexp_replace(digits, "^0+", "")
    n = F.length(stripped)
    return (n < len(BIGINT_MAX)) | ((n == len(BIGINT_MAX)) & (stripped <= F.lit(BIGINT_MAX)))


def payload_reason(payload: Column | str) -> Column:
    """Why a payload cannot be read, or null when it is valid.

    Checked in order: 'empty', 'parts' (not exactly one underscore), 'digits'
    (an empty part or any character other than ASCII 0-9), 'range' (a number
    above the BIGINT maximum).
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    underscores = F.length(p) - F.length(F.regexp_replace(p, "_", ""))
    parts = F.split(p, "_", -1)
    a, b = parts.getItem(0), parts.getItem(1)
    digits_ok = a.rlike(r"\A[0-9]+\z") & b.rlike(r"\A[0-9]+\z")
    return (F.when(p == "", F.lit("empty"))
            .when(underscores != 1, F.lit("parts"))
            .when(~digits_ok, F.lit("digits"))
            .when(~(_fits_bigint(a) & _fits_bigint(b)), F.lit("range")))


def payload_parts(payload: Column | str) -> tuple[Column, Column]:
    """(counter, epoch ms) as BIGINT for a valid payload."""
    p = F.col(payload) if isinstance(payload, str) else payload
    parts = F.split(p, "_", -1)
    return parts.getItem(0).cast("long"), parts.getItem(1).cast("long")
