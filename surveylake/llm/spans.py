"""Positions of regular-expression matches, in built-in functions only.

A higher-order function that appends to an array copies it each time. Long arrays
are therefore worked off in chunks: what every chunk adds up to is known first, so
that each one can start from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 256
NO_SPANS = "array<struct<start:int,end:int,found:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def chunks(items: Column) -> Column:
    """An array cut into arrays of ``CHUNK`` items."""
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / CHUNK).cast("int")), lambda i: F.slice(items, i * CHUNK + 1, F.lit(CHUNK)))
    return F.when(F.size(items) > 0, cut).otherwise(F.slice(F.array(items), 1, 0))


def running(items: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What ``add`` has made of the numbers before each one, from 0."""

    def step(state: Column, item: Column) -> Column:
        return F.struct(add(state["now"], item).alias("now"), F.array_append(state["all"], state["now"]).alias("all"))

    start = F.struct(F.lit(0).alias("now"), F.array().cast("array<int>").alias("all"))
    return F.aggregate(items, start, step, lambda state: state["all"])


def match_spans(text: Column, pattern: Column | str, length=F.length) -> Column:
    """All leftmost non-overlapping matches as structs (start, end, found), from 0, end exclusive.

    ``length`` measures a piece of text; by default in code points. The text
    is cut at its matches, and the lengths of pieces and matches add up to the positions.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    steps = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        F.split(text, pattern, -1),
        lambda m, gap: F.struct(length(gap).alias("gap"), length(m).alias("length"), m.alias("found")),
    )
    none = F.array().cast(NO_SPANS)

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["length"]
        span = F.struct(start.alias("start"), end.alias("end"), step["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda sum_, s: sum_ + s["gap"] + s["length"]))
        starts = running(lengths, lambda at, n: at + n)
        of_part = lambda part, at: F.aggregate(part, F.struct(at.alias("at"), none.alias("spans")), add, lambda state: state["spans"])
        return F.flatten(F.zip_with(parts, starts, of_part))

    # The piece after the last match has none to go with.
    matched = let(steps, lambda all_: F.slice(all_, 1, F.size(all_) - 1))
    return F.when(F.rlike(text, pattern), let(let(matched, chunks), placed)).otherwise(none)


def by_range(spans: Column) -> Column:
    """Spans in chunks with the range of positions that each one covers, for ``exists_near``."""
    return F.transform(
        let(spans, chunks),
        lambda part: F.struct(
            F.array_min(F.transform(part, lambda s: s["start"])).alias("start"),
            F.array_max(F.transform(part, lambda s: s["end"])).alias("end"),
            part.alias("spans"),
        ),
    )


def exists_near(ranges: Column, span: Column, condition: Callable[[Column], Column]) -> Column:
    """True if a span that meets or overlaps ``span`` fulfils the condition; chunks elsewhere are skipped."""
    return F.exists(ranges, lambda r: (r["start"] <= span["end"]) & (span["start"] <= r["end"]) & F.exists(r["spans"], condition))
