"""Hidden cells against a reader who tries every table that fits what is published."""

import itertools
import random

import pytest

from surveylake.operators.linked_cells import ALL, LinkedCells
from surveylake.plans import publication
from surveylake.plans.publication_sql import LINKED_CELLS
from tests.oracle import duckdb_rows

LEAST = 3


def linked(records: list[tuple]) -> LinkedCells:
    """Cells of records (region, code of cut a, code of cut b)."""
    counts = {}
    for region, a, b in records:
        for cut, value in ((ALL, None), ("a", a), ("b", b)):
            for key in ((False, region, cut, value), (True, None, cut, value)):
                counts[key] = counts.get(key, 0) + 1
    return LinkedCells(list(counts), list(counts.values()), LEAST)


def possible_counts(cells: LinkedCells, hidden: set[int]) -> dict[int, set[int]]:
    """The counts of hidden cells in all tables that add up and agree with the shown cells."""
    truth = dict(zip(cells.keys, cells.counts))
    seen = {i: set() for i in hidden}
    inner = [k for k in cells.keys if not k[0] and k[2] != ALL]
    by_cut = {}
    for cut in ("a", "b"):
        keys, tables = [k for k in inner if k[2] == cut], {}
        highest = [range(truth[k], truth[k] + 1) if cells.keys.index(k) not in hidden else range(1, 13) for k in keys]
        for counts in itertools.product(*highest):
            table = dict(zip(keys, counts))
            for (_, region, _, value), n in list(table.items()):
                for key in ((False, region, ALL, None), (True, None, cut, value), (True, None, ALL, None)):
                    table[key] = table.get(key, 0) + n
            if all(n == truth[k] for k, n in table.items() if cells.keys.index(k) not in hidden):
                totals = tuple(sorted((k[1] or "", n) for k, n in table.items() if k[2] == ALL))
                tables.setdefault(totals, []).append(table)
        by_cut[cut] = tables
    for totals in by_cut["a"].keys() & by_cut["b"].keys():
        for table in by_cut["a"][totals] + by_cut["b"][totals]:
            for key, n in table.items():
                if (i := cells.keys.index(key)) in seen:
                    seen[i].add(n)
    return seen


@pytest.mark.parametrize("seed", range(16))
def test_reader_cannot_narrow_hidden_cells_and_none_is_hidden_in_vain(seed):
    rng = random.Random(seed)
    # Two regions with two codes each, or three of which only one has two codes.
    regions = "xyy" if seed % 2 else "xyyyz"
    records = [(rng.choice(regions), rng.choice([1, 2, 2]), rng.choice([1, 1, 2])) for _ in range(rng.randint(4, 10))]
    cells = linked(records if seed % 2 else [r if r[0] == "y" else (r[0], 1, 2) for r in records])
    hidden = cells.choose_hidden()
    assert {i for i, n in enumerate(cells.counts) if n < LEAST} <= hidden
    assert all(len(counts) >= LEAST for counts in possible_counts(cells, hidden).values())
    for shown in hidden:
        if cells.counts[shown] >= LEAST:
            less = possible_counts(cells, hidden - {shown})
            assert min(map(len, less.values())) < LEAST, cells.keys[shown]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_tables(spark, data_root, lake, folder):
    tables = f"{data_root}/{folder}"
    rows = publication.publish_linked_tables(spark, tables, lake).collect()
    _, counted = duckdb_rows(tables, LINKED_CELLS)
    truth = {tuple(r[:6]): r[6:] for r in counted}
    assert {(r.Ano, r.Trimestre, r.national, r.region_name, r.cut, r.value) for r in rows} == set(truth)
    for r in rows:
        n, rate = truth[(r.Ano, r.Trimestre, r.national, r.region_name, r.cut, r.value)]
        if r.hidden:
            assert r.rows is None and r.rate is None
        else:
            assert r.rows == n >= 5 and r.rate == pytest.approx(rate)
