"""Full-width releases against a plain Python reading of the same records."""

import math
import re
from collections import defaultdict

import pandas as pd
import pytest

from surveylake.plans import full_width
from surveylake.sources.layers import committed

NUMBER = {"decimal": re.compile(r"[0-9]+[.][0-9]*|[.][0-9]+"), "int": re.compile("[0-9]+"), "long": re.compile("[0-9]+")}


def _value(record: bytes, start: int, width: int, kind: str):
    text = record[start - 1 : start - 1 + width].decode("latin-1").strip(" ")
    if not NUMBER[kind].fullmatch(text):
        return None
    return float(text) if kind == "decimal" else int(text)


def _kept_records(tables: str):
    """(source_file, line_no) -> values by variable, and the replicate weights or None."""
    layouts = pd.read_parquet(f"{tables}/release_layouts.parquet")
    lines = pd.read_parquet(f"{tables}/full_records.parquet").sort_values(["source_file", "line_no"])
    seen, kept = set(), {}
    for name, number, line in zip(lines.source_file, lines.line_no, lines.line):
        record = line[:-1] if line.endswith(b"\r") else line
        layout = layouts[layouts.year == int(name[6:10])]
        is_weight = layout.variable.str.fullmatch(r"V1028\d{3}")
        plain, weights = layout[~is_weight], layout[is_weight].sort_values("start")
        if not len(plain) or not record.strip(b" ") or len(record) < (plain.start + plain.width - 1).max():
            continue
        values = {r.variable: _value(record, r.start, r.width, r.type) for r in plain.itertuples()}
        values["V2010"] = None if values["V2010"] == 9 else values["V2010"]
        good = 2000 <= (values["Ano"] or 0) <= 2099 and 1 <= (values["Trimestre"] or 0) <= 4
        if not good or (name, record) in seen:
            continue
        seen.add((name, record))
        whole = len(record) >= (weights.start + weights.width - 1).max()
        found = [_value(record, r.start, r.width, r.type) for r in weights.itertuples()] if whole else [None]
        kept[name, number] = values, None if None in found else found
    return kept


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_release_is_read_by_its_own_layout(spark, data_root, lake, folder):
    tables = f"{data_root}/{folder}"
    found = full_width.build_silver_from_release_layouts(spark, tables, lake)
    expected = _kept_records(tables)
    rows = {(r.source_file, r.line_no): r.asDict() for r in found.collect()}
    assert rows.keys() == expected.keys() and len(rows) > 0
    for key, row in rows.items():
        for name in found.columns[2:]:
            value = expected[key][0].get(name)
            assert (None if row[name] is None else float(row[name])) == value, (key, name)
    assert sum(r["rows"] for r in committed(spark, f"{lake}/silver").collect()) == len(rows)


def _informal(v: dict):
    if v["VD4009"] in (8, 9):
        return int(v["V4019"] != 1)
    return {1: 0, 3: 0, 5: 0, 7: 0, 2: 1, 4: 1, 6: 1, 10: 1}.get(v["VD4009"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_standard_errors(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    regions = pd.read_parquet(f"{tables}/state_regions.parquet").dropna().set_index("uf").region_name.to_dict()
    groups = defaultdict(list)
    for (name, _), (v, weights) in _kept_records(tables).items():
        target = _informal(v)
        if v["VD4002"] == 1 and target is not None and v["V1028"] is not None and weights:
            text = lambda x: None if x is None else str(x)
            cuts = {"all": None, "V2007": text(v["V2007"]), "V2010": text(v["V2010"]), "region_name": regions.get(v["UF"])}
            for cut, value in cuts.items():
                groups[int(name[6:10]), int(name[5]), cut, value].append((target, [v["V1028"], *weights]))
    rows = full_width.standard_errors_by_replicates(spark, tables).collect()
    assert {tuple(r)[:4] for r in rows} == groups.keys() and len(rows) == len(groups) > 0
    for r in rows:
        members = groups[tuple(r)[:4]]
        sums = [(sum(w[i] for _, w in members), sum(t * w[i] for t, w in members)) for i in range(len(members[0][1]))]
        rate, *others = [informal / total if total else None for total, informal in sums]
        others = [x for x in others if x is not None]
        assert r.records == len(members)
        if rate is None or not others:
            assert r.standard_error is None and r.rate == rate
            continue
        error = math.sqrt(sum((x - rate) ** 2 for x in others) / len(others))
        assert (r.rate, r.standard_error) == pytest.approx((rate, error), abs=1e-9)
        assert (r.ci_low, r.ci_high) == pytest.approx((rate - 1.96 * error, rate + 1.96 * error), abs=1e-9)


def test_no_filter_parses_the_replicate_weights_again(spark, data_root):
    found = full_width.standard_errors_by_replicates(spark, f"{data_root}/sf0.01")
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("transform(" in line for line in plan) == 1
    assert not any("transform(" in line for line in plan if "Filter" in line)
