"""Dictionary jobs: labels, label conflicts, orphan codes and renumbered codes."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.operators import codes, crosswalk
from surveylake.plans.inputs import SurveyTables
from surveylake.session import materialize, workspace
from surveylake.sources.layers import committed, write_layer

HARMONIZED_SILVER = "harmonized_silver"


def _codebook(survey: SurveyTables) -> DataFrame:
    return survey.table("codebook", "year", "variable", "code", "label")


def decode_category_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same text label for a code in every period, for each coded Silver value."""
    survey = SurveyTables(spark, tables_dir)
    book = _codebook(survey)
    variables = codes.coded_variables(book, [f.name for f in survey.fields])
    out = codes.decode_labels(survey.silver(), book, variables)
    return out.select("source_file", "line_no", "variable", "code", "label")


def find_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose labels changed between release years beyond harmless spelling."""
    return codes.label_conflicts(_codebook(SurveyTables(spark, tables_dir)))


def find_orphan_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded codes (special codes kept) that the dictionary lacks for their year."""
    survey = SurveyTables(spark, tables_dir)
    book = _codebook(survey)
    variables = codes.coded_variables(book, [f.name for f in survey.fields])
    records = survey.silver(special_codes={})
    return codes.orphan_codes(records, book, variables)


def harmonize_renumbered_codes(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The latest year's code for every code of an earlier release year, with its number of records.

    Silver is written to the workspace with the latest codes, so that groups stay
    comparable over time; codes without a partner are NULL there.
    """
    survey = SurveyTables(spark, tables_dir)
    book = _codebook(survey)
    pairs = materialize(crosswalk.latest_codes(book))
    variables = codes.coded_variables(book, [f.name for f in survey.fields])
    path = f"{workspace(spark, tables_dir, lake_dir)}/{HARMONIZED_SILVER}"
    silver = survey.silver().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        harmonized = crosswalk.with_latest_codes(silver, pairs, variables)
        # Periods that no longer have records are emptied.
        write_layer(harmonized, path, committed(spark, path), sort_within=("source_file", "line_no"))
        records = pairs.select(*crosswalk.PAIR, F.lit(0).cast("bigint").alias("records"))
        if variables:
            long = codes.unpivot_codes(silver, variables, keep=("file_year",)).withColumnRenamed("file_year", "year")
            records = records.unionByName(long.groupBy(*crosswalk.PAIR).agg(F.count(F.lit(1)).alias("records")))
        found = materialize(records.groupBy(*crosswalk.PAIR).agg(F.sum("records").alias("records")))
    finally:
        silver.unpersist()
    return pairs.join(found, crosswalk.PAIR).select(
        "variable", F.col("year").alias("ano"), "code", "latest_code", "similarity", "records"
    )
