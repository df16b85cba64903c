"""Survey-weighted statistics over labelled records.

Weights are DECIMAL, so sums are exact and independent of the order in which
partitions are combined; only the final ratios are doubles.  Every operator is
one hash aggregation with map-side partial aggregation, so group skew (one state
holding a large share of the records, say) costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.functions.numbers import safe_ratio
from surveylake.operators.decode import count_if
from surveylake.presets import ANALYSIS_CUTS, QUASI_IDENTIFIERS, MIN_CELL_SIZE, TARGET, WEIGHT

TOTAL = T.DecimalType(38, 8)


def wsum(weight: str, value: Column | None = None, digits: int = 12) -> Column:
    """Exact sum of weight (times an integer-valued ``value``) as DECIMAL(38,8)."""
    w = F.col(weight)
    term = w if value is None else w * value.cast(T.DecimalType(digits, 0))
    return F.sum(term).cast(TOTAL)


def rate_aggs(target: str = TARGET, weight: str = WEIGHT) -> list[Column]:
    """rows, weight and the weighted target sum of a group."""
    return [
        F.count(F.lit(1)).alias("rows"),
        wsum(weight).alias("weight"),
        wsum(weight, F.col(target)).alias("_wy"),
    ]


def finish_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("rate", safe_ratio(F.col("_wy"), F.col("weight"))).drop("_wy")


def weighted(df: DataFrame, weight: str = WEIGHT) -> DataFrame:
    return df.where(F.col(weight).isNotNull())


def weighted_rate(df: DataFrame, target: str = TARGET, weight: str = WEIGHT) -> DataFrame:
    """Overall rate sum(w*y)/sum(w) over rows with a weight."""
    agg = weighted(df, weight).agg(*rate_aggs(target, weight))
    return finish_rate(agg).select("rows", "rate")


def weighted_rate_by_groups(df: DataFrame, keys, target: str = TARGET, weight: str = WEIGHT) -> DataFrame:
    """Rate per observed combination of ``keys``; NULL keys form their own groups."""
    agg = weighted(df, weight).groupBy(*keys).agg(*rate_aggs(target, weight))
    return finish_rate(agg)


def unpivot_as_text(df: DataFrame, columns, name_col: str, value_col: str, keep=()) -> DataFrame:
    """One row per input row and column: (column name, value as text)."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    return df.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(columns)}, {pairs}) AS ({name_col}, {value_col})")


def weighted_rate_by_cut(df: DataFrame, cuts=ANALYSIS_CUTS, target: str = TARGET, weight: str = WEIGHT) -> DataFrame:
    """Rate by each cut on its own, all cuts in one aggregation pass."""
    long = unpivot_as_text(weighted(df, weight), cuts, "cut", "value", keep=(target, weight))
    agg = long.groupBy("cut", "value").agg(*rate_aggs(target, weight))
    return finish_rate(agg)


def weighted_crosstab(
    df: DataFrame,
    row_dim: str,
    other_dims,
    target: str = TARGET,
    weight: str = WEIGHT,
) -> DataFrame:
    """Rate for ``row_dim`` crossed with each of ``other_dims``, with both margins
    and the grand total; grouping flags tell margins from NULL codes."""
    parts = ", ".join(f"'{row_dim}x{o}', `{o}`" for o in other_dims)
    long = weighted(df, weight).selectExpr(
        f"`{row_dim}`", f"`{target}`", f"`{weight}`", f"stack({len(other_dims)}, {parts}) AS (dims, other)"
    )
    agg = long.groupBy("dims", row_dim, "other").agg(*rate_aggs(target, weight))
    # Margins come from the already aggregated cells (at most a few thousand).
    cells = agg.withColumn("role_total", F.lit(False)).withColumn("other_total", F.lit(False))
    margins = []
    for keys, role_total, other_total in (
        (("dims", row_dim), False, True),
        (("dims", "other"), True, False),
        (("dims",), True, True),
    ):
        m = agg.groupBy(*keys).agg(
            F.sum("rows").alias("rows"), F.sum("weight").cast(TOTAL).alias("weight"), F.sum("_wy").cast(TOTAL).alias("_wy")
        )
        if row_dim not in keys:
            m = m.withColumn(row_dim, F.lit(None).cast("int"))
        if "other" not in keys:
            m = m.withColumn("other", F.lit(None).cast("int"))
        margins.append(m.withColumn("role_total", F.lit(role_total)).withColumn("other_total", F.lit(other_total)))
    cols = ["dims", row_dim, "other", "role_total", "other_total", "rows", "weight", "_wy"]
    out = cells.select(*cols)
    for m in margins:
        out = out.unionByName(m.select(*cols))
    return finish_rate(out.withColumn("rows", F.col("rows").cast("bigint")))


def age_band_start(age: Column, starts) -> Column:
    """Lower bound of the band holding ``age``: the greatest start not above it,
    0 below the first start, NULL for a NULL age."""
    band = F.lit(0)
    for start in sorted(starts):
        band = F.when(age >= start, F.lit(start)).otherwise(band)
    return F.when(age.isNotNull(), band)


def age_band_label(start: Column, starts) -> Column:
    """Printable band for a band start: "14-17", ..., "60+", "0-13" below the first."""
    bounds = sorted(starts)
    label = F.when(start == 0, F.lit(f"0-{bounds[0] - 1}"))
    for low, high in zip(bounds, bounds[1:]):
        label = label.when(start == low, F.lit(f"{low}-{high - 1}"))
    return label.when(start == bounds[-1], F.lit(f"{bounds[-1]}+"))


def rate_by_age_band(df: DataFrame, starts, by: str, age: str = "V2009", target: str = TARGET, weight: str = WEIGHT) -> DataFrame:
    """Rate per age band and ``by`` value, per band over all ``by`` values, and
    over everyone; one hash aggregation with rollup."""
    banded = weighted(df, weight).withColumn("band_start", age_band_start(F.col(age), starts))
    agg = banded.rollup("band_start", by).agg(
        F.grouping("band_start").alias("_gb"), F.grouping(by).alias("_gs"), *rate_aggs(target, weight)
    )
    return finish_rate(agg).select(
        age_band_label(F.col("band_start"), starts).alias("age_band"),
        "band_start",
        by,
        (F.col("_gb") == 1).alias("all_ages"),
        (F.col("_gs") == 1).alias(f"all_{by}"),
        "rows",
        "weight",
        "rate",
    )


def rate_with_gap(df: DataFrame, keys, target: str = TARGET, weight: str = WEIGHT) -> DataFrame:
    """Rate per group plus its difference to the overall rate."""
    agg = weighted(df, weight).groupBy(*keys).agg(*rate_aggs(target, weight))
    everything = Window.partitionBy()
    overall = safe_ratio(F.sum("_wy").over(everything), F.sum("weight").over(everything))
    out = finish_rate(agg.withColumn("_all", overall))
    return out.withColumn("gap_to_all", F.col("rate") - F.col("_all")).drop("_all")


def trend_by_quarter(df: DataFrame, target: str = TARGET, weight: str = WEIGHT) -> DataFrame:
    agg = weighted(df, weight).groupBy("Ano", "Trimestre").agg(*rate_aggs(target, weight))
    return agg.select(
        "Ano",
        "Trimestre",
        "rows",
        F.col("weight").alias("employed_population"),
        F.col("_wy").alias("informal_population"),
        safe_ratio(F.col("_wy"), F.col("weight")).alias("rate"),
    )


def population_by(df: DataFrame, keys, weight: str = WEIGHT) -> DataFrame:
    return weighted(df, weight).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), wsum(weight).alias("population")
    )


def weighted_mean(value: str, weight: str = WEIGHT, mask: Column | None = None) -> Column:
    """Weighted mean of ``value`` over rows where it is not NULL (and ``mask``)."""
    keep = F.col(value).isNotNull() if mask is None else F.col(value).isNotNull() & mask
    num = F.sum(F.when(keep, F.col(weight) * F.col(value).cast(T.DecimalType(12, 0)))).cast(TOTAL)
    den = F.sum(F.when(keep, F.col(weight))).cast(TOTAL)
    return safe_ratio(num, den)


def income_gap(df: DataFrame, incomes=("VD4016", "VD4017"), target: str = TARGET, weight: str = WEIGHT) -> DataFrame:
    """Formal versus informal weighted mean of each income column."""
    base = weighted(df, weight)
    aggs = []
    for i, inc in enumerate(incomes):
        aggs += [
            weighted_mean(inc, weight, F.col(target) == 0).alias(f"f{i}"),
            weighted_mean(inc, weight, F.col(target) == 1).alias(f"i{i}"),
        ]
    wide = base.agg(*aggs)
    stack = ", ".join(f"'{inc}', f{i}, i{i}" for i, inc in enumerate(incomes))
    long = wide.selectExpr(f"stack({len(incomes)}, {stack}) AS (income, formal_mean, informal_mean)")
    return long.select(
        "income",
        "formal_mean",
        "informal_mean",
        (F.col("formal_mean") - F.col("informal_mean")).alias("gap"),
        safe_ratio(F.col("informal_mean"), F.col("formal_mean")).alias("ratio"),
    )


def weighted_means_by(df: DataFrame, keys, values: dict[str, str], weight: str = WEIGHT) -> DataFrame:
    """rows and the weighted mean of each value column per group."""
    return weighted(df, weight).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), *[weighted_mean(v, weight).alias(name) for name, v in values.items()]
    )


def share_table(df: DataFrame, keys, weight: str = WEIGHT) -> DataFrame:
    """rows, weight sum and the share of the total weight per group."""
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), wsum(weight).alias("weighted"))
    total = F.sum("weighted").over(Window.partitionBy())
    return agg.withColumn("share", safe_ratio(F.col("weighted"), total))


def group_balance(df: DataFrame, groups=("V2007", "V2010", "region_name"), weight: str = WEIGHT) -> DataFrame:
    """Sample and weighted shares and effective sample size per group value."""
    long = unpivot_as_text(df, groups, "group_column", "value", keep=(weight,))
    w = F.col(weight)
    agg = long.groupBy("group_column", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(w).cast(TOTAL).alias("_w"),
        F.sum(w.cast(T.DecimalType(18, 8)) * w.cast(T.DecimalType(18, 8))).alias("_w2"),
    )
    per_column = Window.partitionBy("group_column")
    return agg.select(
        "group_column",
        "value",
        "rows",
        safe_ratio(F.col("rows"), F.sum("rows").over(per_column)).alias("sample_share"),
        safe_ratio(F.col("_w"), F.sum("_w").over(per_column)).alias("weighted_share"),
        safe_ratio(F.col("_w").cast("double") * F.col("_w").cast("double"), F.col("_w2")).alias("effective_size"),
    )


def small_cells(df: DataFrame, quasi_identifiers=QUASI_IDENTIFIERS, k: int = MIN_CELL_SIZE) -> DataFrame:
    """Combinations of quasi-identifiers with fewer than ``k`` records."""
    return (
        df.groupBy(*quasi_identifiers)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") < k)
    )


def cross_targets(df: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """rows, weight and share of the employed weight per (alvo, proxy) pair."""
    agg = df.groupBy("alvo", "proxy").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(weight)).cast(TOTAL).alias("weighted"),
    )
    total = F.sum("weighted").over(Window.partitionBy())
    return agg.withColumn("share", safe_ratio(F.col("weighted"), total))


__all__ = [
    "age_band_label",
    "age_band_start",
    "count_if",
    "cross_targets",
    "group_balance",
    "income_gap",
    "population_by",
    "rate_by_age_band",
    "rate_with_gap",
    "small_cells",
    "trend_by_quarter",
    "weighted_crosstab",
    "weighted_means_by",
    "weighted_rate",
    "weighted_rate_by_cut",
    "weighted_rate_by_groups",
]
