"""Weights that give every quarter the same make-up of the workforce.

A quarter's weights are multiplied by one factor for each trait of a record, so
that the shares of all its categories meet a common standard. The factors are
found on sums by combination of categories, never on single records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.functions.ordered import join_same_group

# Largest difference between a share and its target, and the largest last step, at which factors count as found.
TOLERANCE = 1e-11
SETTLED = 1e-6
# A last step of this size means that some factors go on to zero.
RUNAWAY = 0.5
MAX_STEPS = 200


def fit_factors(weights: np.ndarray, member: np.ndarray, shares: np.ndarray) -> np.ndarray | None:
    """Factor of each combination, or None if no positive factors give the ``shares``.

    ``member`` has a row for each combination and a column for each category,
    with 1 where it belongs. The factors minimise a convex function, whose slopes
    are the gaps to the targets; without a minimum they grow without end.
    """
    weights = weights / weights.sum()
    logs = np.zeros(len(shares))
    value = lambda at: weights @ np.exp(member @ at) - shares @ at
    for _ in range(MAX_STEPS):
        now = weights * np.exp(member @ logs)
        gaps = member.T @ now - shares
        step = -np.linalg.lstsq(member.T @ (member * now[:, None]), gaps, rcond=1e-13)[0]
        change = np.abs(member @ step).max()
        if np.abs(gaps).max() <= TOLERANCE:
            if change <= SETTLED:
                return np.exp(member @ logs)
            if change > RUNAWAY:
                return None
        step /= max(1.0, change)
        while value(logs + step) > value(logs) + 1e-15 and np.abs(step).max() > 1e-12:
            step /= 2
        logs = logs + step
    return None


def constant_composition(cells: DataFrame, period: Sequence[str], traits: Sequence[str], weight: str = "weight") -> DataFrame:
    """``cells`` (one row per period and combination of traits) with the column ``factor``; NULL if a period has none.

    The standard is each category's share of the weight of all periods. A NULL is a category of its own.
    """
    labels = {t: F.coalesce(F.concat(F.lit("="), F.col(t).cast("string")), F.lit("")) for t in traits}
    standard: dict[str, Mapping[str, float]] = {
        t: {r[0]: float(r[1]) for r in cells.groupBy(labels[t]).agg(F.sum(weight)).collect()} for t in traits
    }

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        member, shares = [], []
        for t in traits:
            present = sorted(set(rows[f"_{t}"]))
            whole = sum(standard[t][c] for c in present)
            member += [(rows[f"_{t}"] == c).to_numpy(float) for c in present]
            shares += [standard[t][c] / whole for c in present]
        factors = fit_factors(rows[weight].to_numpy(float), np.array(member).T, np.array(shares))
        return rows[[*period, *(f"_{t}" for t in traits)]].assign(factor=np.nan if factors is None else factors)

    named = cells.withColumns({f"_{t}": label for t, label in labels.items()})
    narrow = named.select(*period, *(f"_{t}" for t in traits), F.col(weight).cast("double").alias(weight))
    schema = ", ".join([*(f"{p} int" for p in period), *(f"_{t} string" for t in traits), "factor double"])
    factors = narrow.groupBy(*period).applyInPandas(fit, schema).withColumn("factor", F.nanvl("factor", F.lit(None).cast("double")))
    keys = [*period, *(f"_{t}" for t in traits)]
    return join_same_group(named, factors, keys).drop(*(f"_{t}" for t in traits))
