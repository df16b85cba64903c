"""Codes of earlier release years carried over to those of the latest year.

A category keeps its label, more or less, when its code changes. Equal labels
are paired by joins; the few labels that were reworded go through an assignment
with the greatest summed similarity. All of it works on the codebook, which
grows with the releases and not with the records.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveylake.functions.text import nfc_casefold, squeeze_spaces
from surveylake.operators.codes import clean_codebook
from surveylake.session import join_lookup, materialize

PAIR = ["variable", "year", "code"]


def assign(costs: list[list[int]]) -> list[int]:
    """The column of each row in the cheapest assignment, which uses no column twice.

    There are at least as many columns as rows. Rows are added one by one along a
    shortest path of exchanges (the Hungarian method); whole numbers keep it exact.
    """
    columns = len(costs[0])
    row_price, column_price = [0] * len(costs), [0] * columns
    owner: list[int | None] = [None] * columns
    for new_row in range(len(costs)):
        slack: list[int | None] = [None] * columns
        came_from: list[int | None] = [None] * columns
        done: list[int] = []
        row, last = new_row, None
        while row is not None:
            for c in set(range(columns)).difference(done):
                reduced = costs[row][c] - row_price[row] - column_price[c]
                if slack[c] is None or reduced < slack[c]:
                    slack[c], came_from[c] = reduced, last
            step, last_new = min((slack[c], c) for c in range(columns) if c not in done)
            row_price[new_row] += step
            for c in done:
                row_price[owner[c]] += step
                column_price[c] -= step
            for c in range(columns):
                if c not in done:
                    slack[c] -= step
            last = last_new
            done.append(last)
            row = owner[last]
        while last is not None:
            before = came_from[last]
            owner[last] = new_row if before is None else owner[before]
            last = before
    return [owner.index(row) for row in range(len(costs))]


def _pair_similar(pairs: pd.DataFrame) -> pd.DataFrame:
    """The chosen pairs of one variable and year, from all allowed ones."""
    old, new = sorted(set(pairs["code"])), sorted(set(pairs["latest_code"]))
    # Similarities as whole numbers over one denominator. The places of the chosen codes, read as
    # the digits of one number, decide between equal sums.
    whole = math.lcm(*(int(n) for n in pairs["longer"]))
    base, unpaired = len(new) + 1, len(new)
    unit = base ** len(old)
    digit = [base ** (len(old) - 1 - i) for i in range(len(old))]
    never = (len(old) + 1) * whole * unit
    costs = [[never] * len(new) + [unpaired * digit[i]] * len(old) for i in range(len(old))]
    for p in pairs.itertuples():
        i, j = old.index(p.code), new.index(p.latest_code)
        costs[i][j] = j * digit[i] - (int(p.longer) - int(p.edits)) * (whole // int(p.longer)) * unit
    chosen = {(old[i], new[j]) for i, j in enumerate(assign(costs)) if j < unpaired}
    kept = [(p.code, p.latest_code) in chosen for p in pairs.itertuples()]
    return pairs.loc[kept, [*PAIR, "latest_code", "similarity"]]


def latest_codes(codebook: DataFrame) -> DataFrame:
    """The latest year's code for every code of an earlier year, by variable.

    Equal labels (apart from case and spacing) are paired first, smaller codes
    first, with similarity 1. Others are paired so that the summed similarity is
    greatest, where the similarity is the share of the longer label that needs no edit and
    is at least 0.5. ``latest_code`` and ``similarity`` are NULL for a code left over.
    """
    norm = squeeze_spaces(nfc_casefold(F.col("label")))
    book = materialize(clean_codebook(codebook).select("variable", "year", "code", norm.alias("norm")))
    latest_year = F.max("year").over(Window.partitionBy("variable"))
    place = F.row_number().over(Window.partitionBy("variable", "year", "norm").orderBy("code"))
    book = book.select("*", latest_year.alias("latest_year"), place.alias("place"))
    old = book.where("year < latest_year").select(*PAIR, "norm", "place")
    new = book.where("year = latest_year").select("variable", F.col("code").alias("latest_code"), "norm", "place")
    equal = old.join(new, ["variable", "norm", "place"]).select(*PAIR, "latest_code", F.lit(1.0).alias("similarity"))
    equal = materialize(equal)

    left = old.join(equal, PAIR, "left_anti").join(new.withColumnRenamed("norm", "new_norm").drop("place"), "variable")
    free = left.join(equal.select("variable", "year", "latest_code"), ["variable", "year", "latest_code"], "left_anti")
    longer = F.greatest(F.char_length("norm"), F.char_length("new_norm"))
    scored = free.select(*PAIR, "latest_code", F.levenshtein("norm", "new_norm").alias("edits"), longer.alias("longer"))
    allowed = scored.where("2 * edits <= longer").withColumn("similarity", 1 - F.col("edits") / F.col("longer"))
    ddl = "variable STRING, year INT, code INT, latest_code INT, similarity DOUBLE"
    similar = allowed.groupBy("variable", "year").applyInPandas(_pair_similar, ddl)
    return old.select(*PAIR).join(equal.unionByName(similar), PAIR, "left")


def with_latest_codes(records: DataFrame, pairs: DataFrame, variables: list[str], year: str = "file_year") -> DataFrame:
    """``records`` with the codes of ``variables`` replaced by the latest year's.

    Codes of an earlier year without a partner become NULL, also those that its
    codebook doesn't know. Codes of the latest year, and of years without a codebook, stay.
    """
    if not variables:
        return records
    entry = lambda v: F.when(F.col("variable") == v, F.struct("code", "latest_code"))
    maps = [F.map_from_entries(F.collect_list(entry(v))).alias(f"_new_{v}") for v in variables]
    by_year = pairs.groupBy(F.col("year").alias(year)).agg(*maps)
    found = join_lookup(records, by_year, year)
    changed = {
        v: F.when(F.coalesce(F.size(f"_new_{v}"), F.lit(0)) <= 0, F.col(v))
        .otherwise(F.try_element_at(f"_new_{v}", F.col(v).cast("int")))
        .cast(records.schema[v].dataType)
        for v in variables
    }
    return found.withColumns(changed).select(*records.columns)


# Executors run the assignment without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
