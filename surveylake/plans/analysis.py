"""Analysis jobs: survey-weighted informality statistics over Silver and Gold.

Each job takes the Spark session and the folder of input tables and returns
one result DataFrame.  Silver and Gold are derived lazily from the raw lines,
so every job plans the whole chain (decode, deduplicate, label, aggregate)
as one Spark query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.functions.numbers import safe_ratio
from surveylake.operators import stats
from surveylake.operators.curate import contribution_proxy, filter_employed, label_informality
from surveylake.operators.decode import count_if
from surveylake.plans.inputs import SurveyTables
from surveylake.presets import AGE_BAND_STARTS, ANALYSIS_CUTS, MIN_CELL_SIZE, QUASI_IDENTIFIERS
from surveylake.session import materialize


def informality_rate_by_sex_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted informality rate of employed people by sex, plus the overall row,
    straight from the raw fixed-width lines."""
    survey = SurveyTables(spark, tables_dir)
    employed = label_informality(filter_employed(survey.silver()))
    w, y = F.col("V1028"), F.col("alvo")
    counted = w.isNotNull() & y.isNotNull()
    agg = employed.rollup("V2007").agg(
        F.grouping("V2007").alias("_g"),
        F.count(F.lit(1)).alias("employed_rows"),
        count_if(y == 1).alias("informal_rows"),
        F.sum(F.when(counted, w * y.cast("decimal(10,0)"))).cast(stats.TOTAL).alias("_wy"),
        F.sum(F.when(counted, w)).cast(stats.TOTAL).alias("_w"),
    )
    return agg.select(
        (F.col("_g") == 1).alias("total"),
        F.col("V2007").cast("int").alias("V2007"),
        "employed_rows",
        "informal_rows",
        safe_ratio(F.col("_wy"), F.col("_w")).alias("rate"),
    )


def weighted_informality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-weighted informality rate over all employed people in Gold."""
    return stats.weighted_rate(SurveyTables(spark, tables_dir).gold())


def weighted_rate_by_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted informality rate by each of the nine analysis cuts."""
    out = stats.weighted_rate_by_cut(SurveyTables(spark, tables_dir).gold(), ANALYSIS_CUTS)
    return out.select("cut", "value", "rows", "weight", "rate")


def weighted_crosstab_household_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Informality rate for household role by sex and by race, with margins."""
    out = stats.weighted_crosstab(SurveyTables(spark, tables_dir).gold(), "VD2002", ("V2007", "V2010"))
    return out.select(
        "dims", F.col("VD2002").cast("int").alias("VD2002"), F.col("other").cast("int").alias("other"),
        "role_total", "other_total", "rows", "weight", "rate",
    )


def informality_trend_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly weighted rate and the employed population it represents."""
    return stats.trend_by_quarter(SurveyTables(spark, tables_dir).gold())


def informality_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted informality rate per state and period."""
    gold = SurveyTables(spark, tables_dir).gold()
    # region_name is a function of UF, so it rides along as an aggregate.
    out = stats.weighted(gold).groupBy("Ano", "Trimestre", "UF").agg(
        F.any_value("region_name").alias("region_name"), *stats.rate_aggs()
    )
    return stats.finish_rate(out).select("Ano", "Trimestre", "UF", "region_name", "rows", "weight", "rate")


def weighted_rate_by_sex_and_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate at each sex x race intersection and its gap to the overall rate."""
    out = stats.rate_with_gap(SurveyTables(spark, tables_dir).gold(), ["V2007", "V2010"])
    return out.select("V2007", "V2010", "rows", "weight", "rate", "gap_to_all")


def informality_rate_by_age_band(spark: SparkSession, tables_dir: str, starts=AGE_BAND_STARTS) -> DataFrame:
    """Weighted informality rate by age band and sex, with each band's total
    over both sexes and the overall row.

    Bands run from each start in ``starts`` to the next; ages below the first
    start form band 0 and a NULL age its own group."""
    out = stats.rate_by_age_band(SurveyTables(spark, tables_dir).gold(), starts, "V2007")
    return out.select(
        "age_band", "band_start", F.col("V2007").cast("int").alias("V2007"),
        "all_ages", F.col("all_V2007").alias("all_sexes"), "rows", "weight", "rate",
    )


def population_totals_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted population by record period and occupation condition (Silver)."""
    return stats.population_by(SurveyTables(spark, tables_dir).silver(), ["Ano", "Trimestre", "VD4002"])


def weighted_income_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted mean usual income and hours by education and formal status."""
    gold = SurveyTables(spark, tables_dir).gold()
    return stats.weighted_means_by(gold, ["VD3004", "alvo"], {"mean_income": "VD4016", "mean_hours": "VD4031"})


def income_gap_formal_informal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formal versus informal weighted mean income, usual and actual."""
    return stats.income_gap(SurveyTables(spark, tables_dir).gold())


def compare_target_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the informality target and the social-security proxy agree."""
    employed = label_informality(filter_employed(SurveyTables(spark, tables_dir).silver()))
    crossed = employed.withColumn("proxy", contribution_proxy())
    out = stats.cross_targets(crossed)
    return out.select("alvo", "proxy", "rows", "weighted", "share")


def group_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample imbalance and effective size of protected and regional groups."""
    return stats.group_balance(SurveyTables(spark, tables_dir).gold())


def find_small_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quasi-identifier combinations with fewer than five Gold records."""
    return stats.small_cells(SurveyTables(spark, tables_dir).gold(), QUASI_IDENTIFIERS, MIN_CELL_SIZE)


def describe_gold_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of every Gold column."""
    from surveylake.operators.describe import describe_all

    survey = SurveyTables(spark, tables_dir)
    gold = materialize(survey.gold().select(*survey.gold_columns()))
    return describe_all(gold)


def weighted_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population-weighted statistics of the numeric Gold variables."""
    from surveylake.operators.describe import weighted_describe as describe

    columns = ["V2009", "VD2003", "VD4016", "VD4017", "VD4031"]
    gold = materialize(SurveyTables(spark, tables_dir).gold().select("V1028", *columns))
    return describe(gold, columns)


def approximate_income_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted usual-income percentiles by formal status and sex.

    Computed exactly from cumulative weights per distinct income, which meets
    any rank tolerance and costs one aggregation per value."""
    from surveylake.operators.describe import weighted_quantiles

    gold = SurveyTables(spark, tables_dir).gold()
    long = materialize(
        gold.where(F.col("V1028").isNotNull() & F.col("VD4016").isNotNull()).select(
            "alvo", "V2007", F.col("VD4016").alias("value"), F.col("V1028").alias("w")
        )
    )
    out = weighted_quantiles(long, ["alvo", "V2007"], (0.1, 0.25, 0.5, 0.75, 0.9))
    return out.select("alvo", "V2007", F.col("p").cast("double").alias("p"), F.col("value").cast("bigint").alias("value"))
