"""Tables for publication: protected regional rates and the sources of informality gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylake.functions.numbers import safe_ratio
from surveylake.operators import stats
from surveylake.operators.linked_cells import exposed_cells, hide_linked_cells
from surveylake.plans.inputs import SurveyTables
from surveylake.presets import MIN_CELL_SIZE
from surveylake.session import materialize, workspace
from surveylake.sources.layers import committed, read_layer, write_layer

PROTECTED_RATES = "protected_rates"
LINKED_TABLES = "linked_tables"
QUARTER = ["Ano", "Trimestre"]
REGION = ("Ano", "Trimestre", "region_name")
PUBLISHED_CUTS = ("V2007", "V2010", "VD3004", "VD4010")
GAP_ATTRIBUTES = ("V2007", "V2010")
GAP_FACTORS = ("region_name", "VD3004", "VD4010", "VD4011", "V4018", "V4040", "VD2002", *GAP_ATTRIBUTES)


def protect_cells(cells: DataFrame, table: list[str], min_rows: int) -> DataFrame:
    """Adds ``hidden``: cells with fewer than ``min_rows`` rows, and one more where these
    could be worked out from a total.

    ``table`` names the columns whose values share a total. If its small cells are
    just one, or have fewer than ``min_rows`` rows together, its smallest other cell
    is hidden too (ties: the one without a code, then the smallest ``code``).
    """
    small = F.col("rows") < min_rows
    whole = Window.partitionBy(*table)
    smallest = Window.partitionBy(*table, "_small").orderBy("rows", F.col("code").asc_nulls_first())
    marked = cells.withColumn("_small", small).select(
        "*",
        F.count_if("_small").over(whole).alias("_n"),
        F.sum(F.when(F.col("_small"), F.col("rows"))).over(whole).alias("_together"),
        F.row_number().over(smallest).alias("_place"),
    )
    revealing = (F.col("_n") == 1) | ((F.col("_n") > 1) & (F.col("_together") < min_rows))
    hidden = F.col("_small") | (revealing & (F.col("_place") == 1))
    return marked.withColumn("hidden", hidden).drop("_small", "_n", "_together", "_place")


def _regional_sums(gold: DataFrame) -> DataFrame:
    """Rows and sums per quarter, region, published cut and code."""
    cuts = [F.col(c) for c in PUBLISHED_CUTS]
    region = [F.col(c) for c in REGION]
    sums = stats.weighted(gold).groupingSets([region, *[[*region, c] for c in cuts]], *region, *cuts).agg(
        F.coalesce(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in PUBLISHED_CUTS], F.lit("all")).alias("cut"),
        *stats.rate_aggs(),
    )
    return sums.withColumn("code", F.coalesce(*cuts))


def publish_protected_rates(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, min_rows: int = MIN_CELL_SIZE
) -> DataFrame:
    """Regional informality rates by quarter, overall and by sex, race, schooling and
    sector, without the cells that could help to identify respondents.

    Hidden cells stay as rows without figures. The table is stored in the workspace.
    """
    cells = stats.finish_rate(_regional_sums(SurveyTables(spark, tables_dir).gold()))
    safe = protect_cells(cells, [*REGION, "cut"], min_rows)
    shown = [F.when(~F.col("hidden"), F.col(c)).alias(c) for c in ("rows", "weight", "rate")]
    columns = [*REGION, "cut", F.col("code").cast("string").alias("value"), "hidden", *shown]
    path = f"{workspace(spark, tables_dir, lake_dir)}/{PROTECTED_RATES}"
    table = safe.select(*columns, F.col("Ano").alias("file_year"), F.col("Trimestre").alias("file_quarter"))
    # Quarters that no longer have rows are emptied.
    write_layer(table, path, periods=committed(spark, path))
    return read_layer(spark, path).drop("file_year", "file_quarter")


def publish_linked_tables(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None, min_rows: int = MIN_CELL_SIZE
) -> DataFrame:
    """Regional and national informality rates by quarter, overall and by sex, race, schooling
    and sector, published together.

    Cells are hidden so that even all totals combined leave at least ``min_rows``
    possible counts for each of them. The finished tables are checked for that
    before they are stored in the workspace.
    """
    sums = _regional_sums(SurveyTables(spark, tables_dir).gold())
    regional = materialize(
        sums.select(*QUARTER, F.lit(False).alias("national"), "region_name", "cut", "code", "rows", "weight", "_wy")
    )
    country = regional.groupBy(*QUARTER, "cut", "code").agg(*[F.sum(c).alias(c) for c in ("rows", "weight", "_wy")])
    country = country.withColumns({"national": F.lit(True), "region_name": F.lit(None).cast("string")})
    value = F.col("code").cast("string").alias("value")
    cells = stats.finish_rate(regional.unionByName(country)).select(
        *QUARTER, "national", "region_name", "cut", value, "rows", "rate"
    )
    marked = materialize(hide_linked_cells(cells, QUARTER, min_rows))
    exposed = exposed_cells(marked, QUARTER, min_rows).count()
    if exposed:
        raise ValueError(f"{exposed} hidden cells can be worked out from the tables")
    shown = [F.when(~F.col("hidden"), F.col(c)).alias(c) for c in ("rows", "rate")]
    columns = [*QUARTER, "national", "region_name", "cut", "value", "hidden", *shown]
    path = f"{workspace(spark, tables_dir, lake_dir)}/{LINKED_TABLES}"
    table = marked.select(*columns, F.col("Ano").alias("file_year"), F.col("Trimestre").alias("file_quarter"))
    # Quarters that no longer have rows are emptied.
    write_layer(table, path, periods=committed(spark, path))
    return read_layer(spark, path).drop("file_year", "file_quarter")


def decompose_informality_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far differing jobs, schooling and places explain the informality gaps by sex and race.

    Each group is compared with code 1 of its attribute, one factor at a time. The
    composition part is what differing shares of the factor's categories explain at
    average rates, the rate part what differs within categories; they add up to the gap.
    A group absent from a category takes the other group's rate there. Without any
    weight in a group, its figures are NULL.
    """
    gold = stats.weighted(SurveyTables(spark, tables_dir).gold())
    pairs = [(a, f) for a in GAP_ATTRIBUTES for f in GAP_FACTORS if f != a]
    # Records are read and summed once; every attribute and factor works on these sums.
    sums = materialize(gold.groupBy(*GAP_FACTORS).agg(*stats.rate_aggs()))
    long = reduce(
        DataFrame.unionByName,
        [
            sums.groupBy(F.col(a).alias("grp"), F.col(f).cast("string").alias("category")).agg(
                F.lit(a).alias("attribute"), F.lit(f).alias("factor"), F.sum("weight").alias("w"), F.sum("_wy").alias("wy")
            )
            for a, f in pairs
        ],
    ).where(F.col("grp").isNotNull())
    own = long.where(F.col("grp") != 1)
    keys = ["attribute", "factor", "grp"]
    base = long.where(F.col("grp") == 1).drop("grp").join(own.select(*keys).distinct(), keys[:2])
    zero = F.lit(0)
    both = own.select(*keys, "category", "w", "wy", zero.alias("w1"), zero.alias("wy1")).unionByName(
        base.select(*keys, "category", zero.alias("w"), zero.alias("wy"), F.col("w").alias("w1"), F.col("wy").alias("wy1"))
    )
    amounts = ("w", "wy", "w1", "wy1")
    cells = both.groupBy(*keys, "category").agg(*[F.sum(c).cast("double").alias(c) for c in amounts])
    group = Window.partitionBy(*keys)
    cells = cells.select("*", *[F.sum(c).over(group).alias(f"all_{c}") for c in amounts])
    rate, rate1 = safe_ratio(F.col("wy"), F.col("w")), safe_ratio(F.col("wy1"), F.col("w1"))
    rate, rate1 = F.coalesce(rate, rate1), F.coalesce(rate1, rate)
    share, share1 = safe_ratio(F.col("w"), F.col("all_w")), safe_ratio(F.col("w1"), F.col("all_w1"))
    gap = safe_ratio(F.col("all_wy"), F.col("all_w")) - safe_ratio(F.col("all_wy1"), F.col("all_w1"))
    return cells.groupBy(*keys).agg(
        F.first(gap).alias("gap"),
        F.sum((share - share1) * (rate + rate1) / 2).alias("composition_part"),
        F.sum((rate - rate1) * (share + share1) / 2).alias("rate_part"),
    ).select("attribute", "grp", "factor", "gap", "composition_part", "rate_part")
