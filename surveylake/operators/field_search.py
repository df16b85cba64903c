"""Where the fields of known records lie in records of another layout.

Every position of a record has a profile: how often each byte value occurs
there. Fields keep their order, so the places whose profiles fit best together are
found field by field (dynamic programming), with a small cost for every change of shift.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_COST = 0.5
ROWS_AT_ONCE = 1000


def byte_profiles(lines: DataFrame, group: str = "ano") -> DataFrame:
    """Columns ``group``, position (from 0), byte, records from ``lines`` (group, line); one trailing CR doesn't count."""
    carriage_return = F.hex(F.substring("line", -1, 1)) == "0D"
    end = F.octet_length("line") - F.when(carriage_return, 1).otherwise(0)
    rows = lines.select(F.col(group).cast("int").alias(group), F.substring(F.col("line"), F.lit(1), end).alias("line"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            for key in batch[group].unique().to_pylist():
                of_key = [line for k, line in zip(batch[group].to_pylist(), batch["line"].to_pylist()) if k == key]
                places = np.concatenate([np.arange(len(line)) for line in of_key])
                found = np.bincount(places * 256 + np.frombuffer(b"".join(of_key), np.uint8))
                before = totals.get(key, np.zeros(0, np.int64))
                longer, shorter = (found, before) if len(found) > len(before) else (before, found)
                totals[key] = longer.copy()
                totals[key][: len(shorter)] += shorter
        for key, counts in totals.items():
            at = np.nonzero(counts)[0]
            columns = [np.full(len(at), key, np.int32), (at // 256).astype(np.int32), (at % 256).astype(np.int32), counts[at]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [group, "position", "byte", "records"])

    partial = rows.mapInArrow(count, f"{group} int, position int, byte int, records bigint")
    return partial.groupBy(group, "position", "byte").agg(F.sum("records").alias("records"))


def place_fields(fields: Sequence[tuple[int, int]], old: np.ndarray, new: np.ndarray, change_cost: float = CHANGE_COST) -> list[tuple[int, float]]:
    """New start of each field (start, width; positions from 0, ascending) with its bytes' mean distance; empty if they don't fit.

    ``old`` and ``new`` hold the share of every byte value, a row for each position.
    """
    length, blank = len(new), np.zeros(256)
    if not fields:
        return []
    distances, choices, best = [], [], None
    for i, (start, width) in enumerate(fields):
        if width > length:
            return []
        places = length - width + 1
        cost = np.zeros(places)
        for byte in range(width):
            share = old[start + byte] if start + byte < len(old) else blank
            cost += np.abs(new[byte : byte + places] - share).sum(axis=1) / 2
        distances.append(cost / width)
        at = np.arange(places)
        if best is None:
            best, choice = cost + np.where(at == start, 0, change_cost), at
        else:
            before_start, before_width = fields[i - 1]
            # The best place of the field before, if it has to end before this one begins.
            so_far = np.minimum.accumulate(best)
            where = np.maximum.accumulate(np.where(best == so_far, np.arange(len(best)), 0))
            last = np.minimum(at - before_width, len(best) - 1)
            free = np.where(last >= 0, so_far[np.maximum(last, 0)] + change_cost, np.inf)
            same = at - (start - before_start)
            fits = (same >= 0) & (same <= last)
            kept = np.where(fits, best[np.clip(same, 0, len(best) - 1)], np.inf)
            choice = np.where(kept <= free, same, where[np.maximum(last, 0)])
            best = cost + np.minimum(kept, free)
        choices.append(choice)
    if not np.isfinite(best).any():
        return []
    at, found = int(best.argmin()), []
    for distance, choice in zip(reversed(distances), reversed(choices)):
        found.append((at, float(distance[at])))
        at = int(choice[at])
    return found[::-1]
