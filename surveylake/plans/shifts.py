"""Shifts in the distributions of survey variables from one quarter to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.functions.numbers import safe_ratio
from surveylake.functions.ordered import cumulative_sums
from surveylake.operators.codes import coded_variables
from surveylake.plans.inputs import SurveyTables
from surveylake.session import materialize

# Holds every survey number exactly, incomes and weights alike.
VALUE_TYPE = "decimal(27,8)"
PERIOD_FIELDS = ("Ano", "Trimestre")


def distribution_shifts(records: DataFrame, variables: list[str], coded: list[str]) -> DataFrame:
    """Change of each variable against the latest earlier quarter that has records.

    ``records`` has the variables with file_year and file_quarter. Codes are
    compared by half the sum of the differences between their shares, numbers by the
    greatest difference between the cumulative shares (Kolmogorov-Smirnov).
    Records are counted per value before anything else.
    """
    period = F.struct("file_year", "file_quarter")
    pairs = ", ".join(f"'{v}', CAST(`{v}` AS {VALUE_TYPE})" for v in variables)
    counts = (
        records.where("file_year IS NOT NULL")
        .select(period.alias("period"), *variables)
        .selectExpr("period", f"stack({len(variables)}, {pairs}) AS (variable, value)")
        .groupBy("period", "variable", "value")
        .count()
    )
    counts = materialize(counts)
    # A quarter's counts serve twice: as the newer side, and as the older one of the next quarter.
    order = Window.orderBy("period")
    quarters = counts.select("period").distinct().withColumns(
        {"previous": F.lag("period").over(order), "next": F.lead("period").over(order)}
    )
    first = quarters.where("previous IS NULL").select(F.col("period").alias("first"))
    sides = quarters.select("period", F.explode(F.array("period", "next")).alias("compared")).where("compared IS NOT NULL")
    sides = sides.join(F.broadcast(first), F.col("compared") != F.col("first")).drop("first")
    newer = F.col("period") == F.col("compared")
    # One row or two per quarter.
    both = counts.join(F.broadcast(sides), "period").groupBy("compared", "variable", "value").agg(
        F.sum(F.when(newer, F.col("count")).otherwise(0)).alias("new"), F.sum(F.when(newer, 0).otherwise(F.col("count"))).alias("old")
    )
    both = materialize(both)
    known = F.col("value").isNotNull()
    totals = both.groupBy("compared", "variable").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in ("new", "old")),
        *(F.coalesce(F.sum(F.when(known, F.col(side))), F.lit(0)).alias(f"{side}_known") for side in ("new", "old")),
    )
    is_coded = F.col("variable").isin(coded)
    numbers = cumulative_sums(both.where(known & ~is_coded), ["compared", "variable"], "value", ["new", "old"])
    values = both.where(known & is_coded).select("compared", "variable", "new", "old").union(
        numbers.select("compared", "variable", "cum_new", "cum_old")
    )
    # One row per quarter and variable.
    gap = F.abs(safe_ratio(F.col("new"), F.col("new_known")) - safe_ratio(F.col("old"), F.col("old_known")))
    distances = values.join(F.broadcast(totals), ["compared", "variable"]).groupBy("compared", "variable").agg(
        F.when(is_coded, F.sum(gap) / 2).otherwise(F.max(gap)).alias("distance")
    )
    missing = {side: 1 - safe_ratio(F.col(f"{side}_known"), F.col(f"{side}_rows")) for side in ("new", "old")}
    return totals.join(distances, ["compared", "variable"], "left").select(
        F.col("compared.file_year").alias("ano"), F.col("compared.file_quarter").alias("trimestre"), "variable",
        (missing["new"] - missing["old"]).alias("null_change"), "distance",
    )


def detect_distribution_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every variable's distribution moved since the previous quarter, to
    reveal shifted columns and changed survey methods."""
    survey = SurveyTables(spark, tables_dir)
    variables = [f.name for f in survey.fields if f.name not in PERIOD_FIELDS]
    return distribution_shifts(survey.silver(), variables, coded_variables(survey.table("codebook"), variables))
