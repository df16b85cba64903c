"""Layer jobs: Silver and Gold builds, quarantine, lineage-level labels and the
audits that reconcile the layers.

Layers are replaced per source period, and a commit per period follows the data
(see :mod:`surveylake.sources.layers`), so a re-run after a stop anywhere ends
with the same tables as one clean run.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators.curate import (
    contribution_proxy,
    derive_region as attach_region,
    filter_employed,
    gold_frame,
    label_informality as add_target,
    silver_columns,
)
from surveylake.functions.periods import file_quarter, file_year
from surveylake.operators.decode import KEY_COLUMNS, Field, count_if, distinct_records, repeated_records, typed_fields
from surveylake.plans.inputs import SurveyTables
from surveylake.presets import FILE_PREFIX
from surveylake.session import join_lookup, materialize, workspace
from surveylake.sources.layers import PERIOD_COLUMNS, committed, read_layer, write_layer

SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
SILVER_DROPS = "silver_drops"
GOLD_DROPS = "gold_drops"


def _file_periods(lines: DataFrame) -> DataFrame:
    """The periods that the source files of raw lines stand for."""
    name = F.col("source_file")
    files = lines.select("source_file").distinct()
    return files.select(file_year(name, FILE_PREFIX).alias("file_year"), file_quarter(name, FILE_PREFIX).alias("file_quarter"))


def _silver_and_losses(records: DataFrame, fields: list[Field], special_codes: dict) -> tuple[DataFrame, DataFrame]:
    """Silver rows and the silver-stage loss counts per period, both from the
    distinct records of all lines."""
    silver = typed_fields(records.where(F.col("reason").isNull()), fields, special_codes)
    losses = records.groupBy(*PERIOD_COLUMNS, F.coalesce("reason", F.lit("duplicate")).alias("reason")).agg(
        F.sum(F.when(F.col("reason").isNull(), F.col("copies") - 1).otherwise(F.col("copies"))).cast("bigint").alias("n")
    )
    return silver, losses


def _gold_losses(silver: DataFrame) -> DataFrame:
    labelled = add_target(silver)
    employed = F.col("VD4002") == 1
    agg = labelled.groupBy(*PERIOD_COLUMNS).agg(
        count_if(~F.coalesce(employed, F.lit(False))).alias("not_employed"),
        count_if(F.coalesce(employed, F.lit(False)) & F.col("alvo").isNull()).alias("no_target"),
    )
    return agg.selectExpr(*PERIOD_COLUMNS, "stack(2, 'not_employed', not_employed, 'no_target', no_target) AS (reason, n)")


def write_silver(
    tagged: DataFrame, fields: list[Field], special_codes: dict, lake: str, periods: DataFrame | None = None
) -> DataFrame:
    """Write the records of tagged lines to Silver, replacing their periods and
    those in ``periods``, and count the dropped lines per reason and period.
    Returns the stored Silver rows."""
    # One pass over the raw lines feeds the layer, its loss counts and commits.
    records = distinct_records(tagged, fields).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver, losses = _silver_and_losses(records, fields, special_codes)
        loaded = records.select(*PERIOD_COLUMNS).distinct()
        if periods is not None:
            loaded = loaded.union(periods.select(*PERIOD_COLUMNS))
        write_layer(losses, f"{lake}/{SILVER_DROPS}", loaded)
        write_layer(silver, f"{lake}/{SILVER}", loaded, sort_within=("source_file", "line_no"))
    finally:
        records.unpersist()
    return read_layer(tagged.sparkSession, f"{lake}/{SILVER}", silver.schema).select(*silver_columns(fields))


def build_silver_layer(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    lines: DataFrame | None = None,
    periods: DataFrame | None = None,
) -> DataFrame:
    """Decode, type and deduplicate the raw lines into Silver, written per period.

    ``lines`` are the raw lines to load (default: all of ``survey_lines``). The
    periods of their files are replaced, and so are those in ``periods``, which
    may have no line at all. Dropped lines are counted per reason and period.
    Returns the stored Silver rows.
    """
    survey = SurveyTables(spark, tables_dir)
    lake = workspace(spark, tables_dir, lake_dir)
    return write_silver(survey.tagged(lines=lines), survey.fields, survey.special_codes, lake, periods)


def build_gold_layer(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    silver: DataFrame | None = None,
    periods: DataFrame | None = None,
) -> DataFrame:
    """Curate Silver into Gold (employed, with region and target), written per
    period with the rows dropped as not employed or without target counted.

    ``silver`` holds the rows to curate and ``periods`` the periods to replace.
    By default these are all of ``survey_lines`` and its periods.
    """
    survey = SurveyTables(spark, tables_dir)
    lake = workspace(spark, tables_dir, lake_dir)
    if silver is None:
        periods = _file_periods(survey.lines())
    source = (survey.silver() if silver is None else silver).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        gold = gold_frame(source, survey.regions())
        rows = gold.select(*survey.gold_columns(), *PERIOD_COLUMNS)
        write_layer(_gold_losses(source), f"{lake}/{GOLD_DROPS}", periods)
        write_layer(rows, f"{lake}/{GOLD}", periods, sort_within=("source_file", "line_no"))
    finally:
        source.unpersist()
    return read_layer(spark, f"{lake}/{GOLD}").select(*survey.gold_columns())


def gold_from_stored_silver(spark: SparkSession, tables_dir: str, lake: str) -> DataFrame:
    """Rebuild Gold from all periods of the stored Silver."""
    silver = f"{lake}/{SILVER}"
    return build_gold_layer(spark, tables_dir, lake, read_layer(spark, silver), committed(spark, silver))


def quarantine_frame(survey: SurveyTables) -> DataFrame:
    """Every raw line Silver drops, with the first rule it breaks and its bytes."""
    tagged = survey.tagged(keep_line=True)
    dropped = tagged.where(F.col("reason").isNotNull())
    valid = tagged.where(F.col("reason").isNull())
    # Repeated records are found by their hashes. While they are few, their list
    # is broadcast, and no valid line is shuffled.
    groups = materialize(repeated_records(valid))
    copies = (
        join_lookup(valid, groups, ["source_file", *KEY_COLUMNS], "inner")
        .where(F.col("line_no") != F.col("first_line"))
        .withColumn("reason", F.lit("duplicate"))
    )
    cols = ["source_file", "line_no", "reason", "line", *PERIOD_COLUMNS]
    return dropped.select(*cols).unionByName(copies.select(*cols))


def quarantine_bad_records(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write every rejected raw line, with its reason, to the quarantine table
    (replacing each period's earlier quarantine) and return it."""
    survey = SurveyTables(spark, tables_dir)
    lake = workspace(spark, tables_dir, lake_dir)
    loaded = _file_periods(survey.lines())
    write_layer(quarantine_frame(survey), f"{lake}/{QUARANTINE}", loaded, sort_within=("source_file", "line_no"))
    return read_layer(spark, f"{lake}/{QUARANTINE}").select("source_file", "line_no", "reason", "line")


def label_informality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The informality target of every employed Silver record."""
    employed = add_target(filter_employed(SurveyTables(spark, tables_dir).silver()))
    return employed.select("source_file", "line_no", "VD4009", "V4019", "alvo")


def label_contribution_proxy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The social-security proxy target of every employed Silver record."""
    employed = filter_employed(SurveyTables(spark, tables_dir).silver())
    return employed.select("source_file", "line_no", "VD4012", contribution_proxy().alias("proxy"))


def derive_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region code and name of every Silver record, from its state."""
    survey = SurveyTables(spark, tables_dir)
    return attach_region(survey.silver(), survey.regions()).select(
        "source_file", "line_no", "UF", "region_code", "region_name"
    )


def union_periods(frames: list[DataFrame], column_order: list[str] | None = None) -> DataFrame:
    """Stack per-period frames by column name; a column a period lacks is NULL
    there.  Columns follow ``column_order``, then any others in first-seen order."""
    if not frames:
        raise ValueError("no frames to union")
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if column_order:
        first = [c for c in column_order if c in out.columns]
        out = out.select(*first, *[c for c in out.columns if c not in first])
    return out


def union_periods_across_layouts(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Consolidate the stored per-period Silver partitions into one table."""
    lake = workspace(spark, tables_dir, lake_dir)
    build_silver_layer(spark, tables_dir, lake)
    stored = read_layer(spark, f"{lake}/{SILVER}").drop(*PERIOD_COLUMNS)
    return union_periods([stored], SurveyTables(spark, tables_dir).silver_columns())


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in and out of each layer per source period, with a named rule for
    every lost row."""
    survey = SurveyTables(spark, tables_dir)
    records = materialize(distinct_records(survey.tagged(), survey.fields))
    silver, silver_losses = _silver_and_losses(records, survey.fields, survey.special_codes)
    silver_losses = silver_losses.withColumn("stage", F.lit("silver"))
    gold_losses = _gold_losses(silver).withColumn("stage", F.lit("gold"))
    layer_counts = records.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("copies").cast("bigint").alias("bronze_rows"),
        count_if(F.col("reason").isNull()).alias("silver_rows"),
    )
    gold_counts = gold_frame(silver, survey.regions()).groupBy(*PERIOD_COLUMNS).agg(F.count(F.lit(1)).alias("gold_rows"))
    counts = layer_counts.join(gold_counts, list(PERIOD_COLUMNS), "left").fillna(0, ["gold_rows"])
    losses = silver_losses.unionByName(gold_losses).where(F.col("n") > 0)
    out = losses.join(counts, [losses[c].eqNullSafe(counts[c]) for c in PERIOD_COLUMNS], "left")
    return out.select(
        losses["file_year"].alias("ano"), losses["file_quarter"].alias("trimestre"),
        "stage", "reason", "n", "bronze_rows", "silver_rows", "gold_rows",
    )


def _null_counts(df: DataFrame, columns: list[str], layer: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")] + [count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    wide = df.groupBy(*PERIOD_COLUMNS).agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"'{layer}' AS layer", "file_year AS ano", "file_quarter AS trimestre", "rows",
        f"stack({len(columns)}, {stack}) AS (column_name, nulls)",
    ).select("layer", "ano", "trimestre", "column_name", "rows", "nulls")


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL values per column of Silver and Gold, per source period."""
    survey = SurveyTables(spark, tables_dir)
    silver = materialize(survey.silver())
    gold = gold_frame(silver, survey.regions())
    return _null_counts(silver, survey.silver_columns(), "silver").unionByName(
        _null_counts(gold, survey.gold_columns(), "gold")
    )


def _key_rate(df: DataFrame, layer: str, keys) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*keys).alias("distinct_keys"))
    return agg.select(
        F.lit(layer).alias("layer"), "rows", "distinct_keys",
        F.when(F.col("rows") > 0, 1 - F.col("distinct_keys") / F.col("rows")).alias("rate"),
    )


def duplicate_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of duplicate records in Bronze, Silver and Gold."""
    survey = SurveyTables(spark, tables_dir)
    records = materialize(distinct_records(survey.tagged(), survey.fields))
    bronze = records.agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")
    ).select(
        F.lit("bronze").alias("layer"), "rows", "distinct_keys",
        F.when(F.col("rows") > 0, 1 - F.col("distinct_keys") / F.col("rows")).alias("rate"),
    )
    silver = typed_fields(records.where(F.col("reason").isNull()), survey.fields, survey.special_codes)
    gold = gold_frame(silver, survey.regions())
    return bronze.unionByName(_key_rate(silver, "silver", ["source_file", "line_no"])).unionByName(
        _key_rate(gold, "gold", ["source_file", "line_no"])
    )


def layer_period_counts(spark: SparkSession, lake: str, layer: str) -> DataFrame:
    stored = read_layer(spark, f"{lake}/{layer}")
    return stored.groupBy(*PERIOD_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file", "line_no").alias("_distinct")
    ).select(
        F.lit(layer).alias("layer"), F.col("file_year").alias("ano"), F.col("file_quarter").alias("trimestre"),
        "rows", (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
    )


def resume_interrupted_refresh(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Re-run the Silver and Gold builds over whatever an earlier (possibly
    stopped) run left, and report the committed rows per layer and period."""
    lake = workspace(spark, tables_dir, lake_dir)
    build_silver_layer(spark, tables_dir, lake)
    gold_from_stored_silver(spark, tables_dir, lake)
    return layer_period_counts(spark, lake, SILVER).unionByName(layer_period_counts(spark, lake, GOLD))
