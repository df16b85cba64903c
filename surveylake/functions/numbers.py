"""Typed parsing of decoded text fields.

A field is *blank* when its text is NULL, *valid* when it is a plain number
(digits only; decimals with exactly one decimal point) and *unparsable*
otherwise.  Only valid text is converted, so ANSI casts never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"^[0-9]+\z"
DECIMAL_PATTERN = r"^([0-9]+[.][0-9]*|[.][0-9]+)\z"

# Spark type of each layout type.
SPARK_TYPES: dict[str, T.DataType] = {
    "int": T.IntegerType(),
    "long": T.LongType(),
    "decimal": T.DecimalType(22, 8),
}


def spark_type(layout_type: str) -> T.DataType:
    try:
        return SPARK_TYPES[layout_type.strip().lower()]
    except KeyError as exc:
        raise ValueError(f"unknown layout type {layout_type!r}") from exc


def is_valid_number(text: Column, layout_type: str) -> Column:
    pattern = DECIMAL_PATTERN if layout_type.strip().lower() == "decimal" else INTEGER_PATTERN
    return text.rlike(pattern)


def parse_number(text: Column, layout_type: str) -> Column:
    """The typed value of valid text; NULL for blank or unparsable text."""
    target = spark_type(layout_type)
    return F.when(is_valid_number(text, layout_type), text.try_cast(target)).otherwise(
        F.lit(None).cast(target)
    )


def null_special(value: Column, codes) -> Column:
    """NULL where the value is one of the special not-declared codes."""
    if not codes:
        return value
    return F.when(~value.isin(list(codes)) | value.isNull(), value)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double"))
