"""Fields that moved between release years, found in the records themselves."""

from __future__ import annotations

import logging
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.periods import file_year
from surveylake.operators.field_search import byte_profiles, place_fields
from surveylake.presets import REPLICATE_WEIGHTS
from surveylake.session import materialize
from surveylake.sources.tables import read_table

RESULT = "ano int, variable string, found_start int, shift int, distance double, declared_start int, agrees boolean"
log = logging.getLogger(__name__)


def _shares(profile: pd.DataFrame) -> np.ndarray:
    """Share of each byte value among the records that reach a position."""
    counts = np.zeros((int(profile["position"].max()) + 1, 256))
    counts[profile["position"], profile["byte"]] = profile["records"]
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def locate_moved_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each variable of the year before lies in a year's records, next to the official layout.

    Replicate weights are left out. Variables whose found and declared start
    differ are logged as warnings.
    """
    lines = read_table(spark, tables_dir, "full_records", "source_file", "line")
    profiles = byte_profiles(lines.select(file_year(F.col("source_file")).alias("ano"), "line").where("ano IS NOT NULL"))
    # One row per year and variable.
    layouts: dict[int, dict[str, tuple[int, int]]] = {}
    for r in read_table(spark, tables_dir, "release_layouts", "year", "variable", "start", "width").collect():
        layouts.setdefault(r["year"], {})[r["variable"]] = (r["start"], r["width"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        year, found = int(rows["compared"].iloc[0]), []
        old, new = rows[rows["ano"] == year - 1], rows[rows["ano"] == year]
        known = sorted((place, name) for name, place in layouts.get(year - 1, {}).items() if not re.match(REPLICATE_WEIGHTS, name))
        if len(old) and len(new):
            places = place_fields([(start - 1, width) for (start, width), _ in known], _shares(old), _shares(new))
            for ((start, _), name), (at, distance) in zip(known, places):
                declared = layouts.get(year, {}).get(name, (None,))[0]
                found.append((year, name, at + 1, at + 1 - start, distance, declared, declared == at + 1))
        return pd.DataFrame(found, columns=[c.split()[0] for c in RESULT.split(", ")]).astype({"declared_start": "Int32"})

    # A year's profile serves for itself and as the older one of the next.
    pairs = profiles.select("*", F.explode(F.array("ano", F.col("ano") + 1)).alias("compared"))
    located = materialize(pairs.groupBy("compared").applyInPandas(compare, RESULT))
    for r in located.where("NOT agrees").orderBy("ano", "found_start").collect():
        log.warning("%s: %s found at byte %s, declared at %s", r["ano"], r["variable"], r["found_start"], r["declared_start"])
    return located
