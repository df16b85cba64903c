"""Codebook operators: consistent labels across release years, label
conflicts and codes the dictionary does not know.

The codebook is one row per (year, variable, code); it grows with the number
of releases, not with the records, and is joined to records by broadcast
only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.functions.text import is_all_upper, nfc, nfc_casefold, squeeze_spaces
from surveylake.session import join_lookup


def clean_codebook(codebook: DataFrame) -> DataFrame:
    return codebook.select("year", "variable", "code", "label").dropDuplicates(["year", "variable", "code"])


def canonical_labels(codebook: DataFrame) -> DataFrame:
    """One label per (variable, code): the latest year's, NFC-normalised with
    white space squeezed; an all-upper-case label gives way to the latest year
    whose label is not all upper case."""
    book = clean_codebook(codebook).withColumn("norm", squeeze_spaces(nfc(F.col("label"))))
    upper = is_all_upper(F.col("norm"))
    agg = book.groupBy("variable", "code").agg(
        F.max_by("norm", "year").alias("_latest"),
        F.max_by(F.when(~upper, F.col("norm")), F.when(~upper, F.col("year"))).alias("_latest_mixed"),
    )
    return agg.select(
        "variable",
        "code",
        F.when(is_all_upper(F.col("_latest")) & F.col("_latest_mixed").isNotNull(), F.col("_latest_mixed"))
        .otherwise(F.col("_latest"))
        .alias("label"),
    )


def coded_variables(codebook: DataFrame, columns: list[str]) -> list[str]:
    """Record columns that the codebook describes (a short list of names)."""
    present = {r[0] for r in codebook.where(F.col("variable").isin(columns)).select("variable").distinct().collect()}
    return [c for c in columns if c in present]


def unpivot_codes(records: DataFrame, variables: list[str], keep=("source_file", "line_no")) -> DataFrame:
    """One row per record and coded variable with a non-NULL code."""
    pairs = ", ".join(f"'{v}', CAST(`{v}` AS INT)" for v in variables)
    long = records.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(variables)}, {pairs}) AS (variable, code)")
    return long.where(F.col("code").isNotNull())


def decode_labels(records: DataFrame, codebook: DataFrame, variables: list[str]) -> DataFrame:
    """Attach the canonical label to every coded value (NULL when unknown)."""
    long = unpivot_codes(records, variables)
    return join_lookup(long, canonical_labels(codebook), ["variable", "code"], "left")


def label_conflicts(codebook: DataFrame) -> DataFrame:
    """Codes whose normalised labels differ between years, or that are missing
    in a year where their variable appears."""
    book = clean_codebook(codebook).withColumn(
        "norm", squeeze_spaces(nfc_casefold(F.col("label")))
    )
    years_per_variable = book.groupBy("variable").agg(F.count_distinct("year").alias("_var_years"))
    per_code = book.groupBy("variable", "code").agg(
        F.array_sort(F.collect_set("year")).alias("years"),
        F.array_sort(F.collect_set("norm")).alias("labels"),
    )
    joined = per_code.join(years_per_variable, "variable")
    return joined.where((F.size("labels") > 1) | (F.size("years") < F.col("_var_years"))).select(
        "variable", "code", "years", "labels"
    )


def orphan_codes(records: DataFrame, codebook: DataFrame, variables: list[str], year_col: str = "Ano") -> DataFrame:
    """Coded values with no codebook row for their variable and record year."""
    long = unpivot_codes(records, variables, keep=(year_col,)).withColumnRenamed(year_col, "year")
    known = clean_codebook(codebook).select("year", "variable", "code")
    # Counted first, so that the join sees each code of a year once.
    counts = long.groupBy("year", "variable", "code").agg(F.count(F.lit(1)).alias("n"))
    missing = counts.join(known, ["year", "variable", "code"], "left_anti")
    return missing.groupBy("variable", "code").agg(F.sum("n").alias("n"))
