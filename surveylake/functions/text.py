"""Label normalisation.  Spark has no Unicode normalisation function, so NFC
runs in a vectorised pandas UDF over the (small) label columns."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F


def _nfc(labels: pd.Series) -> pd.Series:
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def _nfc_casefold(labels: pd.Series) -> pd.Series:
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).casefold())


def nfc(text: Column) -> Column:
    """Unicode NFC form of each label."""
    return F.pandas_udf(_nfc, "string")(text)


def nfc_casefold(text: Column) -> Column:
    """NFC form, case-folded (full Unicode case folding)."""
    return F.pandas_udf(_nfc_casefold, "string")(text)


def squeeze_spaces(text: Column) -> Column:
    """Inner runs of white space collapsed to one space, ends trimmed."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def is_all_upper(text: Column) -> Column:
    """True when the text has letters and none of them is lower case."""
    return (text == F.upper(text)) & (text != F.lower(text))


# Executors run these functions without the package installed: ship the
# module's code with the task instead of a reference to it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
