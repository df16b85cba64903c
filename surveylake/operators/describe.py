"""Descriptive statistics: unweighted (as a data frame's ``describe``) and
population-weighted, with exact quantiles.

Quantiles come from counts (or weights) per distinct value and their
cumulative sums in value order (see :mod:`surveylake.functions.ordered`), so no
column is ever collected into a single buffer or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveylake.functions.numbers import safe_ratio
from surveylake.functions.ordered import cumulative_sums, join_same_group

QUARTILES = (0.25, 0.5, 0.75)
TOTAL = T.DecimalType(38, 8)


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType, T.DoubleType, T.FloatType))


def _long_values(df: DataFrame, columns: list[str], cast: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS {cast})" for c in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)").where(F.col("value").isNotNull())


def interpolated_quantiles(df: DataFrame, columns: list[str], probs=QUARTILES) -> DataFrame:
    """Per column, quantiles interpolated linearly between order statistics
    (position (n - 1) * p, counting from 0), as pandas computes them."""
    counts = _long_values(df, columns, "DOUBLE").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    cum = cumulative_sums(counts, ["column_name"], "value", ["c"])
    n = cum.groupBy("column_name").agg(F.sum("c").alias("n"))
    with_n = cum.join(F.broadcast(n), "column_name")
    outs = []
    for i, p in enumerate(probs):
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.least(F.floor(h) + 1, F.col("n") - 1)
        # the k-th order statistic (from 0) is the smallest value with cum > k
        outs += [
            F.min(F.when(F.col("cum_c") > lo, F.col("value"))).alias(f"_lo{i}"),
            F.min(F.when(F.col("cum_c") > hi, F.col("value"))).alias(f"_hi{i}"),
            F.first(h - lo).alias(f"_f{i}"),
        ]
    agg = with_n.groupBy("column_name").agg(*outs)
    return agg.select(
        "column_name",
        *[(F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{int(p * 100)}") for i, p in enumerate(probs)],
    )


def describe_all(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column.  Numbers: count, mean, sample std, min, quartiles,
    max.  Text: count, distinct values, most frequent value (ties to the
    smallest) and its frequency."""
    columns = columns or df.columns
    types = dict(df.dtypes)
    schema = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in columns if _is_numeric(schema[c])]
    text = [c for c in columns if c not in numeric]
    parts = []
    if numeric:
        aggs = []
        for i, c in enumerate(numeric):
            x = F.col(c).cast("double")
            aggs += [F.count(c).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                     F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(numeric))
        moments = wide.selectExpr(f"stack({len(numeric)}, {stack}) AS (column_name, count, mean, std, min, max)")
        quants = interpolated_quantiles(df, numeric)
        parts.append(
            moments.join(quants, "column_name", "left").select(
                "column_name", F.col("count").cast("bigint").alias("count"), "mean", "std", "min",
                F.col("q25"), F.col("q50"), F.col("q75"), "max",
                F.lit(None).cast("bigint").alias("unique"), F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("bigint").alias("freq"),
            )
        )
    if text:
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in text)
        long = df.selectExpr(f"stack({len(text)}, {pairs}) AS (column_name, value)")
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
        stats = counts.groupBy("column_name").agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("c")).otherwise(0)).cast("bigint").alias("count"),
            F.count("value").alias("unique"),
            F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("c")).alias("neg"), F.col("value").alias("v")))).alias("_top"),
        )
        # Without rows, a column has no values to count.
        listed = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, text))).alias("column_name"))
        stats = listed.join(stats, "column_name", "left").fillna(0, ["count"])
        parts.append(
            stats.select(
                "column_name", "count",
                *[F.lit(None).cast("double").alias(k) for k in ("mean", "std", "min", "q25", "q50", "q75", "max")],
                F.when(F.col("count") > 0, F.col("unique")).alias("unique"),
                F.col("_top.v").alias("top"), (-F.col("_top.neg")).cast("bigint").alias("freq"),
            )
        )
    del types
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weighted_quantiles(long: DataFrame, group_cols: list[str], probs, weight: str = "w") -> DataFrame:
    """Smallest value whose cumulative weight (values ascending) reaches p
    times the group's total weight, per group and p; exact, in DECIMAL."""
    per_value = long.groupBy(*group_cols, "value").agg(F.sum(weight).cast(TOTAL).alias("w"))
    cum = cumulative_sums(per_value, group_cols, "value", ["w"])
    totals = per_value.groupBy(*group_cols).agg(F.sum("w").cast(TOTAL).alias("_W"))
    with_total = join_same_group(cum, totals, group_cols)
    probs_sql = ", ".join(f"CAST({p} AS DECIMAL(10,4))" for p in probs)
    exploded = with_total.withColumn("p", F.explode(F.expr(f"array({probs_sql})")))
    reached = exploded.where(F.col("cum_w") >= F.col("p") * F.col("_W"))
    return reached.groupBy(*group_cols, "p").agg(F.min("value").alias("value"), F.first("_W").alias("_W"))


def weighted_describe(df: DataFrame, columns: list[str], weight: str = "V1028", probs=QUARTILES) -> DataFrame:
    """Weighted count, total, mean, population std and quantiles per column."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in columns)
    long = df.selectExpr(f"`{weight}` AS w", f"stack({len(columns)}, {pairs}) AS (column_name, value)").where(
        F.col("value").isNotNull() & F.col("w").isNotNull()
    )
    x = F.col("value").cast(T.DecimalType(20, 0))
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("w").cast(TOTAL).alias("weight"),
        F.sum(F.col("w") * x).cast(TOTAL).alias("_wx"),
        F.sum(F.col("w") * x * x).alias("_wxx"),
    )
    mean = safe_ratio(F.col("_wx"), F.col("weight"))
    ex2 = safe_ratio(F.col("_wxx"), F.col("weight"))
    moments = moments.select(
        "column_name", "n", "weight", mean.alias("mean"),
        F.sqrt(F.greatest(ex2 - mean * mean, F.lit(0.0))).alias("std"),
    )
    quants = weighted_quantiles(long, ["column_name"], probs).where(F.col("_W") > 0)
    pivot = quants.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == F.lit(p).cast("decimal(10,4)"), F.col("value"))).cast("double").alias(f"q{int(p * 100)}") for p in probs]
    )
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = every.join(moments, "column_name", "left").join(pivot, "column_name", "left")
    zero = F.col("weight").isNull() | (F.col("weight") == 0)
    return out.select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "weight",
        *[F.when(~zero, F.col(c)).alias(c) for c in ("mean", "std", *[f"q{int(p * 100)}" for p in probs])],
    )
