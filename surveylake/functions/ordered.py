"""Cumulative sums in value order without a single-task window.

Exact quantiles and rank statistics need, for every distinct value, the total
of all smaller values in its group.  One window over a whole group would sort
it in a single task; instead each group's values are cut into buckets at
approximate quantiles, running sums are taken inside each bucket (balanced
tasks), and each bucket's offset comes from a small table of bucket totals.
The result is exact: the approximation only decides where buckets split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values whose running sums one task takes, about.
VALUES_PER_BUCKET = 100_000


def join_same_group(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, where NULL is a key like any other; each key column is kept once."""
    right = right.withColumnsRenamed({k: f"_same_{k}" for k in keys})
    same = [left[k].eqNullSafe(right[f"_same_{k}"]) for k in keys]
    return left.join(right, same, how).drop(*(f"_same_{k}" for k in keys))


def cumulative_sums(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    buckets: int | None = None,
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same group whose
    ``order_col`` is at most this row's.  Aggregate to one row per value first
    so hot values cost nothing. The number of buckets follows the largest group
    unless ``buckets`` gives it."""
    if not group_cols:
        with_key = df.withColumn("_all", F.lit(0))
        return cumulative_sums(with_key, ["_all"], order_col, sum_cols, buckets).drop("_all")
    if buckets is None:
        largest = df.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
        buckets = max(2, math.ceil(largest / VALUES_PER_BUCKET))
    probs = [i / buckets for i in range(1, buckets)]
    splits = df.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(order_col), probs, max(10_000, 10 * buckets)).alias("_splits")
    )
    keyed = join_same_group(df, splits, group_cols, "left")
    keyed = keyed.withColumn(
        "_bucket", F.size(F.filter(F.col("_splits"), lambda s: s < F.col(order_col)))
    ).drop("_splits")
    inner = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(F.col(order_col))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = keyed.select(
        "*", *[F.sum(c).over(inner).alias(f"_run_{c}") for c in sum_cols]
    )
    totals = keyed.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    out = join_same_group(running, offsets, [*group_cols, "_bucket"], "left")
    return out.select(
        *df.columns, *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols]
    )
