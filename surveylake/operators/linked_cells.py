"""Protection of small cells in tables that share their totals.

A reader knows every shown count, that hidden cells have at least one record, and
that all counts add up. For one cut (regions by codes, with both totals) the tables
which fit this knowledge are the flows through a network whose edges are the cells,
so how far a hidden count can move follows from rerouting flow. Cuts share the
totals of their regions; where those are hidden, the cuts must agree on them.

All of this works on the counts of one quarter, whose number depends on regions
and codes and not on the records.
"""

from __future__ import annotations

import sys
from collections import deque
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "all"


@dataclass
class LinkedCells:
    """The cells of one quarter: (national, region, cut, value) with their counts."""

    keys: list[tuple]
    counts: list[int]
    least: int

    @cached_property
    def edges(self) -> list[tuple]:
        """Where each cell's records come from and go to: start, region, code, end and back."""
        found = []
        for national, region, cut, value in self.keys:
            if cut == ALL:
                found.append(("end", "start") if national else ("start", ("region", region)))
            else:
                found.append((("code", value), "end") if national else (("region", region), ("code", value)))
        return found

    @cached_property
    def totals(self) -> list[int]:
        return [i for i, key in enumerate(self.keys) if key[2] == ALL]

    @cached_property
    def cuts(self) -> dict[str, dict]:
        """For every cut the edges at each node, those of the shared totals included."""
        networks = {}
        for cut in sorted({key[2] for key in self.keys} - {ALL}):
            at = networks[cut] = {}
            for i, key in enumerate(self.keys):
                if key[2] in (cut, ALL):
                    tail, head = self.edges[i]
                    at.setdefault(tail, []).append((i, 1, head))
                    at.setdefault(head, []).append((i, -1, tail))
        return networks

    def move(self, cut: str, flow: dict, bounds: dict, cell: int, by: int) -> int:
        """Changes a cell of ``flow`` by up to ``by``, with others of its cut making up for it.
        Returns how far it got. Cells without bounds are shown and stay."""
        at, (tail, head) = self.cuts[cut], self.edges[cell]
        source, target, sign = (head, tail, 1) if by > 0 else (tail, head, -1)
        missing = abs(by)
        while missing:
            reached, queue = {source: None}, deque([source])
            while queue and target not in reached:
                node = queue.popleft()
                for i, direction, other in at[node]:
                    if i != cell and i in bounds and other not in reached:
                        low, high = bounds[i]
                        room = high - flow[i] if direction > 0 else flow[i] - low
                        if room > 0:
                            reached[other] = (node, i, direction, room)
                            queue.append(other)
            if target not in reached:
                break
            path, node = [], target
            while reached[node]:
                path.append(reached[node])
                node = reached[node][0]
            step = min(missing, *(room for _, _, _, room in path))
            for _, i, direction, _ in path:
                flow[i] += direction * step
            flow[cell] += sign * step
            missing -= step
        return abs(by) - missing

    def fits(self, cut: str, bounds: dict) -> dict | None:
        """Counts of a cut within ``bounds`` that add up, near the true ones; None if there are none."""
        flow = dict(enumerate(self.counts))
        for i, (low, high) in bounds.items():
            if self.keys[i][2] in (cut, ALL):
                wrong = max(low - flow[i], 0) or min(high - flow[i], 0)
                if wrong and self.move(cut, flow, bounds, i, wrong) < abs(wrong):
                    return None
        return flow

    def possible(self, bounds: dict) -> bool:
        """Whether all cuts have counts within ``bounds`` that agree on the shared totals."""
        waiting = [bounds]
        while waiting:
            bounds = waiting.pop()
            flows = []
            for cut in self.cuts:
                flow = self.fits(cut, bounds)
                if flow is None:
                    break
                flows.append(flow)
            else:
                split = next((t for t in self.totals if len({f[t] for f in flows}) > 1), None)
                if split is None:
                    return True
                low, high = bounds[split]
                middle = min(f[split] for f in flows)
                # Either all cuts have at most the smallest count found, or all have more.
                waiting += [bounds | {split: (low, middle)}, bounds | {split: (middle + 1, high)}]
        return False

    def bounds(self, hidden: set[int]) -> dict:
        """What a reader knows of hidden counts; no cell needs more than the given leeway upwards."""
        leeway = self.least * (len(self.keys) + 1)
        return {i: (1, self.counts[i] + leeway) for i in hidden}

    def is_safe(self, cell: int, hidden: set[int]) -> bool:
        """Whether a reader is left with at least ``least`` possible counts for a hidden cell."""
        bounds, wanted = self.bounds(hidden), self.least - 1
        cuts = list(self.cuts) if self.keys[cell][2] == ALL else [self.keys[cell][2]]
        open_totals = [t for t in self.totals if t in hidden]
        if cell not in self.totals:
            within = {i: b for i, b in bounds.items() if i not in open_totals}
            if sum(self.leeway(cuts[0], within, cell, wanted)) >= wanted:
                return True
            if not open_totals:
                return False
        up, down = (min(way) for way in zip(*(self.leeway(cut, bounds, cell, wanted) for cut in cuts)))
        if up + down < wanted:
            return False
        found, count = 0, self.counts[cell]
        for other in [count + d for d in range(1, up + 1)] + [count - d for d in range(1, down + 1)]:
            found += self.possible(bounds | {cell: (other, other)})
            if found >= wanted:
                return True
        return False

    def leeway(self, cut: str, bounds: dict, cell: int, wanted: int) -> tuple[int, int]:
        """How far a cell can go up and down within its cut, up to ``wanted``."""
        up = self.move(cut, dict(enumerate(self.counts)), bounds, cell, wanted)
        down = min(wanted, self.counts[cell] - 1)
        return up, down and self.move(cut, dict(enumerate(self.counts)), bounds, cell, -down)

    def exposed(self, hidden: set[int]) -> int | None:
        """A hidden cell that a reader can narrow down too far, if there is one."""
        return next((i for i in sorted(hidden, key=lambda i: self.counts[i]) if not self.is_safe(i, hidden)), None)

    def choose_hidden(self) -> set[int]:
        """Small cells and as many others as needed: none of these could be shown alone.

        All cells start hidden. Large ones are then shown, totals first, in groups
        that are halved where a group as a whole would give a hidden cell away.
        """
        hidden = set(range(len(self.keys)))
        order = lambda i: (self.keys[i][2] != ALL, not self.keys[i][0], -self.counts[i])
        changed = True
        while changed:
            changed = False
            groups = [sorted((i for i in hidden if self.counts[i] >= self.least), key=order)]
            while groups:
                group = groups.pop()
                if group and self.exposed(hidden.difference(group)) is None:
                    hidden.difference_update(group)
                    changed = True
                elif len(group) > 1:
                    half = len(group) // 2
                    groups += [group[half:], group[:half]]
        return hidden


CELL = ("national", "region_name", "cut", "value")


def _linked(cells: pd.DataFrame, least: int) -> LinkedCells:
    keys = [tuple(None if part is None or part != part else part for part in key) for key in zip(*(cells[c] for c in CELL))]
    return LinkedCells(keys, [int(n) for n in cells["rows"]], least)


def _one_task_each(cells: DataFrame, tables: list[str]) -> DataFrame:
    """Deals groups of linked tables over the tasks: they are small, but take long to search."""
    return cells.repartition(max(1, cells.select(*tables).distinct().count()), *tables)


def hide_linked_cells(cells: DataFrame, tables: list[str], least: int) -> DataFrame:
    """Adds ``hidden`` so that readers who combine all totals are left with ``least`` possible counts for every hidden cell.

    ``cells`` has one row per observed cell: ``national``, ``region_name``, ``cut`` ('all' for
    the totals of a region and of all regions), ``value`` and ``rows``. ``tables``
    names the columns whose cells belong together, such as the quarter. NULL regions and values are ordinary ones.
    """

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        hidden = _linked(group, least).choose_hidden()
        return group.assign(hidden=[i in hidden for i in range(len(group))])

    schema = cells.withColumn("hidden", F.lit(True)).schema
    return _one_task_each(cells, tables).groupBy(*tables).applyInPandas(mark, schema)


def exposed_cells(cells: DataFrame, tables: list[str], least: int) -> DataFrame:
    """The hidden cells for which combined totals leave fewer than ``least`` possible counts."""

    def find(group: pd.DataFrame) -> pd.DataFrame:
        linked, hidden = _linked(group, least), {i for i, h in enumerate(group["hidden"]) if h}
        return group[[i in hidden and not linked.is_safe(i, hidden) for i in range(len(group))]]

    return _one_task_each(cells, tables).groupBy(*tables).applyInPandas(find, cells.schema)


# Executors run the search without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
