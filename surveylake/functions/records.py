"""Byte-level handling of raw fixed-width records.

Positions are 1-based byte offsets, as in the record layout.  Slicing happens on
the raw bytes before decoding, so accented Latin-1 bytes never shift a field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN1 = "ISO-8859-1"


def strip_cr(line: Column) -> Column:
    """The record: the line without one trailing CR byte."""
    n = F.octet_length(line)
    ends_in_cr = (n > 0) & (F.substring(line, -1, 1) == F.lit(bytearray(b"\r")))
    return F.when(ends_in_cr, line.substr(F.lit(1), n - 1)).otherwise(line)


def record_length(line: Column) -> Column:
    """Length of the record: the line's length less one trailing CR byte."""
    n = F.octet_length(line)
    ends_in_cr = (n > 0) & (F.substring(line, -1, 1) == F.lit(bytearray(b"\r")))
    return n - ends_in_cr.cast("int")


def record_field_text(line: Column, rec_len: Column, start: int, width: int) -> Column:
    """A field of the record (the line without its trailing CR), sliced from the
    line itself: the width is clipped at the record's end, so no copy of the
    record is ever made."""
    clipped = F.greatest(F.least(F.lit(width), rec_len - start + 1), F.lit(0))
    return F.nullif(F.trim(F.decode(line.substr(F.lit(start), clipped), LATIN1)), F.lit(""))


def is_blank_record(line: Column, rec_len: Column) -> Column:
    """The record is empty or all spaces; only lines starting with a space are decoded."""
    first_is_space = F.substring(line, 1, 1) == F.lit(bytearray(b" "))
    return (rec_len == 0) | (
        first_is_space & (F.trim(F.decode(line.substr(F.lit(1), rec_len), LATIN1)) == F.lit(""))
    )


def is_blank(record: Column) -> Column:
    """Empty, or nothing but spaces.  The first byte is tested first, so most
    records are never decoded for this check."""
    first_is_space = F.substring(record, 1, 1) == F.lit(bytearray(b" "))
    return (F.octet_length(record) == 0) | (
        first_is_space & (F.trim(F.decode(record, LATIN1)) == F.lit(""))
    )


def field_text(line: Column, start: int, width: int) -> Column:
    """The field's bytes read as Latin-1, spaces trimmed; NULL when empty or past the end."""
    return F.nullif(F.trim(F.decode(F.substring(line, start, width), LATIN1)), F.lit(""))


def head_text(line: Column, n_bytes: int = 200) -> Column:
    """The first ``n_bytes`` bytes of a line read as Latin-1."""
    return F.decode(F.substring(line, 1, n_bytes), LATIN1)
