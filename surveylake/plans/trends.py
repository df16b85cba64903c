"""Informality over time: four-quarter windows kept current quarter by quarter,
and rates at a constant make-up of the workforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.functions.numbers import safe_ratio
from surveylake.functions.ordered import join_same_group
from surveylake.operators import stats
from surveylake.operators.composition import constant_composition
from surveylake.plans.inputs import SurveyTables
from surveylake.presets import FILE_PREFIX
from surveylake.session import materialize, workspace
from surveylake.sources.layers import PERIOD_COLUMNS, committed, read_layer, write_layer

QUARTER_SUMS = "quarter_sums"
ADJUSTED_WEIGHTS = "adjusted_weights"
ROLLING_CUTS = ("V2007", "V2010", "UF", "VD4010")
QUARTERS = 4
INCOME = "VD4016"
# A stored income stands for at most twice this share of a group's weight.
INCOME_STEP = 0.0025
TRAITS = ("region_name", "V2007", "VD3004", "VD4010")
GROUP = [*PERIOD_COLUMNS, "cut", "value"]


def quarter_sums(gold: DataFrame, cuts: Sequence[str] = ROLLING_CUTS) -> DataFrame:
    """Partial results of each quarter: one row per cut and value, with sums that add up
    over quarters and a summary of the incomes.

    The summary has at most a thousand incomes with their weights. Frequent incomes
    stand for themselves, runs of rare ones are represented by their highest.
    """
    pairs = ", ".join(["'all', CAST(NULL AS STRING)", *(f"'{c}', CAST(`{c}` AS STRING)" for c in cuts)])
    long = stats.weighted(gold).selectExpr(*PERIOD_COLUMNS, "V1028", "alvo", INCOME, f"stack({len(cuts) + 1}, {pairs}) AS (cut, value)")
    # One row per different income; everything else works on these.
    incomes = long.groupBy(*GROUP, INCOME).agg(*stats.rate_aggs())
    known = F.col(INCOME).isNotNull()
    share = safe_ratio(F.col("weight"), F.sum(F.when(known, F.col("weight"))).over(Window.partitionBy(*GROUP)))
    so_far = Window.partitionBy(*GROUP).orderBy(F.col(INCOME).asc_nulls_first())
    frequent = known & (F.col("_share") >= INCOME_STEP)
    run = F.struct(
        F.count_if(frequent).over(so_far).alias("after"), frequent.alias("frequent"),
        F.floor(F.sum(F.when(known, F.col("_share"))).over(so_far) / INCOME_STEP).alias("step"),
    )
    runs = incomes.withColumn("_share", F.coalesce(share, F.lit(0.0))).withColumn("_run", run).groupBy(*GROUP, "_run", known.alias("_known")).agg(
        F.max(INCOME).alias("income"), *[F.sum(c).alias(c) for c in ("rows", "weight", "_wy")]
    )
    summary = F.collect_list(F.when(F.col("_known"), F.struct("income", F.col("weight").cast("double").alias("weight"))))
    return runs.groupBy(*GROUP).agg(
        F.sum("rows").alias("rows"), *[F.sum(c).cast(stats.TOTAL).alias(c) for c in ("weight", "_wy")], F.array_sort(summary).alias("incomes")
    )


def weighted_median(incomes: Column) -> Column:
    """The first income of a sorted summary up to which half its weight lies; NULL without weight."""
    half = F.aggregate(incomes, F.lit(0.0), lambda total, i: total + i["weight"]) / 2

    def add(state: Column, i: Column) -> Column:
        weight = state["weight"] + i["weight"]
        found = F.coalesce(state["found"], F.when((weight > 0) & (weight >= half), i["income"]))
        return F.struct(weight.alias("weight"), found.alias("found"))

    start = F.struct(F.lit(0.0).alias("weight"), F.lit(None).cast("bigint").alias("found"))
    return F.aggregate(incomes, start, add, lambda state: state["found"])


def rolling_statistics(sums: DataFrame, quarters: int = QUARTERS) -> DataFrame:
    """Statistics of every window of consecutive quarters from ``quarter_sums``."""
    number = F.col("file_year") * 4 + F.col("file_quarter") - 1
    last = F.explode(F.sequence(number, number + quarters - 1)).alias("last")
    spread = sums.select("*", last)
    complete = spread.where("cut = 'all'").groupBy("last").count().where(F.col("count") == quarters).select("last")
    windows = spread.join(complete, "last").groupBy("last", "cut", "value").agg(
        F.sum("rows").alias("rows"), *[F.sum(c).alias(c) for c in ("weight", "_wy")],
        F.array_sort(F.flatten(F.collect_list("incomes"))).alias("incomes"),
    )
    return windows.select(
        F.floor(F.col("last") / 4).cast("int").alias("ano"), (F.col("last") % 4 + 1).cast("int").alias("trimestre"), "cut", "value", "rows",
        (F.col("weight").cast("double") / quarters).alias("employed_population"),
        safe_ratio(F.col("_wy"), F.col("weight")).alias("rate"), weighted_median(F.col("incomes")).alias("median_income"),
    )


def rolling_year_statistics(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, replaced: Sequence[tuple[int, int]] | None = None
) -> DataFrame:
    """Four-quarter moving informality rates, employed population and median incomes, by cut.

    Each quarter's partial results are stored. ``replaced`` names the quarters
    (year, quarter) released or revised since the last run: only their records are read. By default all are.
    """
    path = f"{workspace(spark, tables_dir, lake_dir)}/{QUARTER_SUMS}"
    survey = SurveyTables(spark, tables_dir)
    if replaced is None:
        gold, periods = survey.gold(), committed(spark, path)
    else:
        files = [f"{FILE_PREFIX}_0{quarter}{year}.txt" for year, quarter in replaced]
        gold = survey.gold(survey.lines().where(F.col("source_file").isin(files)))
        periods = spark.createDataFrame([tuple(p) for p in replaced], "file_year INT, file_quarter INT")
    sums = quarter_sums(gold.where("file_year IS NOT NULL"))
    write_layer(sums, path, periods=periods)
    return rolling_statistics(read_layer(spark, path, sums.schema))


def trend_at_constant_composition(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Quarterly informality rates as they are and with the workforce of all quarters together.

    The standard covers region, sex, schooling and sector. What the two rates
    differ by comes from the quarter's own make-up. Each record's new weight is stored in the workspace.
    """
    survey = SurveyTables(spark, tables_dir)
    gold = survey.gold().where("V1028 > 0 AND file_year IS NOT NULL")
    gold = materialize(gold.select("source_file", "line_no", *PERIOD_COLUMNS, *TRAITS, "V1028", "alvo"))
    keys = [*PERIOD_COLUMNS, *TRAITS]
    cells = materialize(constant_composition(materialize(gold.groupBy(*keys).agg(*stats.rate_aggs())), PERIOD_COLUMNS, TRAITS))
    path = f"{workspace(spark, tables_dir, lake_dir)}/{ADJUSTED_WEIGHTS}"
    weights = join_same_group(gold, cells.select(*keys, "factor"), keys)
    adjusted = (F.col("V1028").cast("double") * F.col("factor")).alias("adjusted_weight")
    write_layer(weights.select("source_file", "line_no", "V1028", adjusted, *PERIOD_COLUMNS), path, periods=committed(spark, path))
    weight, informal = (F.col(c).cast("double") * F.col("factor") for c in ("weight", "_wy"))
    rates = cells.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("rows").alias("rows"), safe_ratio(F.sum("_wy"), F.sum("weight")).alias("rate"), safe_ratio(F.sum(informal), F.sum(weight)).alias("adjusted_rate")
    )
    return rates.select(
        F.col("file_year").alias("ano"), F.col("file_quarter").alias("trimestre"), "rows", "rate", "adjusted_rate",
        (F.col("rate") - F.col("adjusted_rate")).alias("composition_effect"),
    )
