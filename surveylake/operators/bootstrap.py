"""Confidence intervals of fairness gaps by resampling the audit records.

A resample draws as many records as there are, with replacement. Records that
count alike are interchangeable, so it is enough to draw how often each kind of
record comes up: the records themselves are only counted, once, and results don't
depend on how they are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.presets import PROTECTED

DRAWS = 20_000
SEED = 42
# What lies outside the interval on each side.
TAIL = 0.025
REFERENCE_CODE = 1
RESULT = "model string, attribute string, grp int, metric string, n bigint, gap double, ci_low double, ci_high double"


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.full(len(part), np.nan), where=whole > 0)


def _rates(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Recall and false-positive rate; the columns are tp, fn, fp, tn."""
    tp, fn, fp, tn = counts.T
    return {"recall": _ratio(tp, tp + fn), "fpr": _ratio(fp, fp + tn)}


def gap_intervals(kinds: pd.DataFrame, attributes: Sequence[str], draws: int = DRAWS) -> pd.DataFrame:
    """Gaps of one model with their intervals, from its kinds of records: ``rows`` (what a record adds) and ``records``."""
    kinds = kinds.assign(order=[str([tuple(r.values()) for r in rows]) for rows in kinds["rows"]]).sort_values("order")
    n = int(kinds["records"].sum())
    drawn = np.random.default_rng(SEED).multinomial(n, kinds["records"].to_numpy(float) / n, draws)
    drawn = np.vstack([kinds["records"].to_numpy(), drawn])

    def counts(attribute: str, code: int) -> np.ndarray:
        """Records of a group by outcome, in the audit sample and then in each resample."""
        outcomes = [(1, 1), (1, 0), (0, 1), (0, 0)]
        adds = [[sum((r["label"], r["prediction"]) == o for r in rows if r[attribute] == code) for o in outcomes] for rows in kinds["rows"]]
        return drawn @ np.array(adds)

    found = []
    for attribute in attributes:
        codes = {r[attribute] for rows in kinds["rows"] for r in rows if r[attribute] is not None}
        reference = _rates(counts(attribute, REFERENCE_CODE))
        for code in sorted(codes - {REFERENCE_CODE}):
            of_group = counts(attribute, code)
            for metric, rates in _rates(of_group).items():
                gap, *resampled = rates - reference[metric]
                limits = [None, None]
                if not np.isnan(gap):
                    known = np.array(resampled)[~np.isnan(resampled)]
                    limits = [s * np.quantile(s * known, TAIL, method="inverted_cdf") if len(known) else None for s in (1, -1)]
                found.append((kinds["model"].iloc[0], attribute, code, metric, int(of_group[0].sum()), None if np.isnan(gap) else gap, *limits))
    return pd.DataFrame(found, columns=["model", "attribute", "grp", "metric", "n", "gap", "ci_low", "ci_high"])


def fairness_gap_intervals(scored: DataFrame, attributes: Sequence[str] = PROTECTED, draws: int = DRAWS) -> DataFrame:
    """Recall and false-positive rate of each group minus those of code 1, with 95% intervals, per model.

    ``scored`` is a table of scored records; a record ``k`` is drawn with all its rows.
    """
    rows = scored.where("prediction IS NOT NULL")
    adds = F.struct(*[F.col(a).cast("int").alias(a) for a in attributes], F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
    records = rows.groupBy("model", "k").agg(F.array_sort(F.collect_list(adds)).alias("rows"))
    kinds = records.groupBy("model", "rows").agg(F.count(F.lit(1)).alias("records"))
    resample: Callable[[pd.DataFrame], pd.DataFrame] = lambda of_model: gap_intervals(of_model, attributes, draws)
    return kinds.groupBy("model").applyInPandas(resample, RESULT)
