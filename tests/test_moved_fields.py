"""Fields found again after they were moved on purpose, and the search against all placements."""

from itertools import product

import numpy as np
import pytest

from surveylake.operators.field_search import CHANGE_COST, place_fields
from surveylake.plans.moved_fields import locate_moved_fields


def test_placement_is_the_best_of_all():
    rng = np.random.default_rng(7)
    for _ in range(40):
        old, new = (np.eye(256)[rng.integers(0, 3, n)] * 0.8 + np.eye(256)[rng.integers(0, 3, n)] * 0.2 for n in (8, 9))
        fields = [(0, 2), (2, 1), (4, 2)]

        def cost(starts):
            shifts = [0, *(s - f[0] for s, f in zip(starts, fields))]
            apart = sum(np.abs(old[f[0] + b] - new[s + b]).sum() / 2 for s, f in zip(starts, fields) for b in range(f[1]))
            return apart + CHANGE_COST * sum(a != b for a, b in zip(shifts, shifts[1:]))

        allowed = [s for s in product(range(8), range(9), range(8)) if s[0] + 2 <= s[1] and s[1] + 1 <= s[2]]
        found = [start for start, _ in place_fields(fields, old, new)]
        assert tuple(found) in allowed and cost(found) == pytest.approx(min(map(cost, allowed)))
    assert place_fields([(0, 5)], old, new[:3]) == []


def test_a_shifted_field_is_named(spark, tmp_path):
    rng = np.random.default_rng(1)
    # Made-up records: from the second year on, "income" and all behind it stand three bytes further right.
    def line(moved):
        sex, income, code = rng.choice(["1", "2"]), f"{rng.integers(0, 9999):06d}", rng.choice(["AB", "CD"])
        return bytearray(f"{sex}{'...' * moved}{income}{code}".encode() + b"\r" * int(rng.integers(0, 2)))

    rows = [(f"HLS_01{year}.txt", i, line(year > 2023)) for year in (2023, 2024) for i in range(200)]
    spark.createDataFrame(rows, "source_file string, line_no long, line binary").write.parquet(str(tmp_path / "full_records.parquet"))
    layout = [(year, name, start, width) for year in (2023, 2024) for name, start, width in [("sex", 1, 1), ("income", 2, 6), ("code", 8, 2), ("V1028001", 9, 1)]]
    spark.createDataFrame(layout, "year int, variable string, start int, width int").write.parquet(str(tmp_path / "release_layouts.parquet"))
    found = locate_moved_fields(spark, str(tmp_path)).orderBy("found_start").collect()
    assert [(r.ano, r.variable, r.found_start, r.shift, r.declared_start, r.agrees) for r in found] == [
        (2024, "sex", 1, 0, 1, True), (2024, "income", 5, 3, 2, False), (2024, "code", 11, 3, 8, False),
    ]


def test_official_layouts_are_confirmed(spark, data_root):
    found = locate_moved_fields(spark, f"{data_root}/sf0.01").collect()
    assert {r.ano for r in found} == {2024, 2025} and sum(r.agrees for r in found) >= 0.9 * len(found)
