"""Jobs over full-width releases, whose layout changes from year to year and
whose records end in replicate weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.numbers import safe_ratio
from surveylake.operators.curate import gold_frame
from surveylake.operators.decode import KEY_COLUMNS, repeated_records, typed_fields
from surveylake.operators.yearly_layouts import YearlyLayouts, tag_releases, yearly_layouts
from surveylake.plans.layers import write_silver
from surveylake.presets import SPECIAL_CODES, WEIGHT
from surveylake.session import join_lookup, materialize, workspace
from surveylake.sources.layers import PERIOD_COLUMNS
from surveylake.sources.tables import read_table

CUTS = ("V2007", "V2010", "region_name")
# Half the width of a 95% confidence interval, in standard errors.
INTERVAL = 1.96


def _layouts(spark: SparkSession, tables_dir: str) -> YearlyLayouts:
    return yearly_layouts(read_table(spark, tables_dir, "release_layouts", "year", "variable", "start", "width", "type"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "full_records", "source_file", "line_no", "line")


def build_silver_from_release_layouts(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Decode every release with the layout of its own year into one Silver table.

    Variables are matched by name; one that a year's layout lacks is NULL there.
    Silver is written per period, with the dropped records counted by reason,
    to ``lake_dir``, by default apart from the Silver of ``survey_lines``.
    """
    layouts = _layouts(spark, tables_dir)
    lake = lake_dir or f"{workspace(spark, tables_dir)}/full_width"
    return write_silver(tag_releases(_lines(spark, tables_dir), layouts), layouts.variables(), SPECIAL_CODES, lake)


def replicate_errors(records: DataFrame, cuts=CUTS) -> DataFrame:
    """Rate of ``alvo`` = 1 with its standard error, per period and for each value of each cut.

    ``records`` has the period columns, the cuts, ``alvo`` and ``weights``, an
    array with the record's weight and then its replicate weights. The sums are
    taken once per combination of all cuts, and the cuts are made from those.
    """
    weight = F.col("weight")
    cells = (
        records.select(*PERIOD_COLUMNS, *cuts, "alvo", F.posexplode("weights").alias("replicate", "weight"))
        .groupBy(*PERIOD_COLUMNS, *cuts, "replicate")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(weight).alias("all"), F.sum(weight * F.col("alvo")).alias("informal"))
    )
    pairs = ", ".join(["'all', CAST(NULL AS STRING)", *(f"'{c}', CAST(`{c}` AS STRING)" for c in cuts)])
    long = cells.selectExpr(
        *PERIOD_COLUMNS, "replicate", "records", "`all`", "informal", f"stack({len(cuts) + 1}, {pairs}) AS (cut, value)"
    )
    group = [*PERIOD_COLUMNS, "cut", "value"]
    rates = long.groupBy(*group, "replicate").agg(
        F.sum("records").alias("records"), safe_ratio(F.sum("informal"), F.sum("all")).alias("rate")
    )
    main = F.col("replicate") == 0
    # One rate per replicate weight; those without a sum are NULL and left out.
    found = rates.groupBy(*group).agg(
        F.max(F.when(main, F.col("records"))).alias("records"),
        F.max(F.when(main, F.col("rate"))).alias("rate"),
        F.collect_list(F.when(~main, F.col("rate"))).alias("others"),
    )
    squares = F.aggregate("others", F.lit(0.0), lambda s, r: s + (r - F.col("rate")) * (r - F.col("rate")))
    return found.withColumn("standard_error", F.sqrt(safe_ratio(squares, F.size("others")))).drop("others")


def standard_errors_by_replicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted informality rate with its design-based standard error and 95%
    confidence interval, per quarter, overall and by sex, race and region.

    Records without a full set of weights are left out.
    """
    layouts = _layouts(spark, tables_dir)
    tagged = tag_releases(_lines(spark, tables_dir), layouts, keep_line=True).where("reason IS NULL")
    keep = ("source_file", "line_no", "line", "rec_len", *PERIOD_COLUMNS, *KEY_COLUMNS)
    typed = typed_fields(tagged, layouts.variables(), SPECIAL_CODES, keep)
    # The few repeated records are found by their hashes, so the long lines stay where they are.
    copies = materialize(repeated_records(tagged))
    first = join_lookup(typed, copies, ["source_file", *KEY_COLUMNS]).where("first_line IS NULL OR line_no = first_line")
    regions = read_table(spark, tables_dir, "state_regions", "uf", "region_name")
    weights = F.concat(F.array(WEIGHT), layouts.replicate_weights()).cast("array<double>")
    # As a generated column the weights are parsed once; a filter on a computed one would parse them again.
    weighted = gold_frame(first, regions).select(*PERIOD_COLUMNS, *CUTS, "alvo", F.explode(F.array(weights)).alias("weights"))
    found = replicate_errors(weighted.where(F.forall("weights", lambda w: w.isNotNull())))
    margin = INTERVAL * F.col("standard_error")
    return found.select(
        F.col("file_year").alias("ano"), F.col("file_quarter").alias("trimestre"), "cut", "value", "records", "rate",
        "standard_error", (F.col("rate") - margin).alias("ci_low"), (F.col("rate") + margin).alias("ci_high"),
    )
