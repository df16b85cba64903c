"""Moving statistics and constant composition against plain calculations on Gold."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveylake.operators.composition import constant_composition, fit_factors
from surveylake.plans import trends
from surveylake.plans.inputs import SurveyTables
from surveylake.sources.layers import read_layer


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def survey(spark, data_root, request):
    tables = f"{data_root}/{request.param}"
    columns = ["file_year", "file_quarter", "V1028", "alvo", "VD4016", "line_no", *dict.fromkeys([*trends.ROLLING_CUTS, *trends.TRAITS])]
    return tables, SurveyTables(spark, tables).gold().where("V1028 IS NOT NULL").select(*columns).collect()


def test_rolling_statistics_match_gold(spark, survey, lake):
    tables, gold = survey
    groups, quarters = defaultdict(list), set()
    for r in gold:
        quarters.add(r.file_year * 4 + r.file_quarter - 1)
    for r in gold:
        for last in range(r.file_year * 4 + r.file_quarter - 1, r.file_year * 4 + r.file_quarter + 3):
            if {last - i for i in range(4)} <= quarters:
                for cut, value in [("all", None), *((c, r[c]) for c in trends.ROLLING_CUTS)]:
                    groups[last // 4, last % 4 + 1, cut, None if value is None else str(value)].append(r)
    found = {(r.ano, r.trimestre, r.cut, r.value): r for r in trends.rolling_year_statistics(spark, tables, lake).collect()}
    assert found.keys() == groups.keys() and found
    for key, rows in groups.items():
        weight = float(sum(r.V1028 for r in rows))
        assert found[key].rows == len(rows) and found[key].employed_population == pytest.approx(weight / 4)
        assert found[key].rate == (pytest.approx(float(sum(r.V1028 * r.alvo for r in rows)) / weight) if weight else None)
        incomes = [(r.VD4016, float(r.V1028)) for r in rows if r.VD4016 is not None]
        half, median = sum(w for _, w in incomes), found[key].median_income
        if not half:
            assert median is None
            continue
        assert median in {i for i, _ in incomes}
        assert sum(w for i, w in incomes if i < median) <= 0.51 * half + 1e-6
        assert sum(w for i, w in incomes if i <= median) >= 0.49 * half - 1e-6


def test_replacing_a_quarter_reads_only_its_records(spark, data_root, lake, tmp_path):
    tables = f"{data_root}/sf0.01"
    before = {tuple(r)[:4]: tuple(r) for r in trends.rolling_year_statistics(spark, tables, lake).collect()}
    # A made-up revision: the quarter keeps every other record, and other quarters' lines can't be read any more.
    for name in ("layout", "state_regions"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(str(tmp_path / f"t/{name}.parquet"))
    lines = spark.read.parquet(f"{tables}/survey_lines.parquet")
    revised = lines.where("source_file = 'HLS_032024.txt' AND line_no % 2 = 0")
    revised.write.parquet(str(tmp_path / "t/survey_lines.parquet"))
    after = {tuple(r)[:4]: tuple(r) for r in trends.rolling_year_statistics(spark, str(tmp_path / "t"), lake, [(2024, 3)]).collect()}
    changed = {key[:2] for key in before.keys() | after.keys() if before.get(key) != after.get(key)}
    assert changed == {(2024, 3), (2024, 4), (2025, 1), (2025, 2)}
    whole = tmp_path / "all"
    for name in ("layout", "state_regions"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(str(whole / f"{name}.parquet"))
    lines.where("source_file <> 'HLS_032024.txt'").union(revised).write.parquet(str(whole / "survey_lines.parquet"))
    full = trends.rolling_year_statistics(spark, str(whole), str(tmp_path / "lake2")).collect()
    assert {tuple(r)[:4]: tuple(r) for r in full} == after


def test_incomes_of_a_large_group(spark):
    rng = np.random.default_rng(2)
    incomes = np.concatenate([rng.integers(1, 10**7, 20_000), np.full(3000, 1412)])
    rows = [(2024, 1, float(w), 1, int(i)) for w, i in zip(rng.integers(1, 9, len(incomes)), incomes)]
    gold = spark.createDataFrame(rows, "file_year int, file_quarter int, V1028 double, alvo int, VD4016 bigint")
    gold = gold.withColumn("V1028", F.col("V1028").cast("decimal(22,8)"))
    summary = trends.quarter_sums(gold, ["alvo"]).where("cut = 'all'").first()["incomes"]
    assert len(summary) < 1000 and sum(i.weight for i in summary) == pytest.approx(sum(r[2] for r in rows))
    for part in (0.1, 0.5, 0.9):
        total, below = sum(r[2] for r in rows), 0.0
        for i in summary:
            below += i.weight
            if below >= part * total:
                break
        assert sum(r[2] for r in rows if r[4] < i.income) <= (part + 0.005) * total


def test_adjusted_weights_meet_the_standard(spark, survey, lake):
    tables, gold = survey
    gold = [r for r in gold if r.V1028 > 0]
    found = trends.trend_at_constant_composition(spark, tables, lake).collect()
    stored = read_layer(spark, f"{lake}/{trends.ADJUSTED_WEIGHTS}")
    assert stored.count() == len(gold) and stored.where("adjusted_weight <= 0").count() == 0
    records = SurveyTables(spark, tables).gold().select("source_file", "line_no", "alvo", *trends.TRAITS)
    joined = stored.join(records, ["source_file", "line_no"]).collect()
    for row in found:
        assert row.rows == sum((r.file_year, r.file_quarter) == (row.ano, row.trimestre) for r in gold)
        mine = [r for r in joined if (r.file_year, r.file_quarter) == (row.ano, row.trimestre)]
        if row.adjusted_rate is None:
            continue
        total = sum(r.adjusted_weight for r in mine)
        assert row.adjusted_rate == pytest.approx(sum(r.adjusted_weight * r.alvo for r in mine) / total)
        for trait in trends.TRAITS:
            present = {r[trait] for r in mine}
            whole = float(sum(r.V1028 for r in gold if r[trait] in present))
            for value in present:
                share = float(sum(r.V1028 for r in gold if r[trait] == value)) / whole
                assert sum(r.adjusted_weight for r in mine if r[trait] == value) / total == pytest.approx(share, abs=1e-8)
    assert any(r.adjusted_rate is not None for r in found)


def test_factors_exist_only_where_positive_ones_do():
    member = lambda pairs: np.array([[a == 0, a == 1, b == 0, b == 1] for a, b in pairs], float)
    half = np.array([0.5, 0.5, 0.5, 0.5])
    factors = fit_factors(np.array([3.0, 1.0, 2.0, 5.0]), member([(0, 0), (0, 1), (1, 0), (1, 1)]), half)
    assert factors is not None and factors.min() > 0
    # Only a weight of zero for the middle combination would do, or no weights at all.
    assert fit_factors(np.array([3.0, 1.0, 2.0]), member([(0, 0), (0, 1), (1, 1)]), half) is None
    assert fit_factors(np.array([3.0, 1.0]), member([(0, 0), (1, 1)]), np.array([0.5, 0.5, 0.3, 0.7])) is None


def test_a_quarter_at_the_standard_keeps_its_weights(spark):
    cells = spark.createDataFrame([(q, a, b, w) for q in (1, 2) for a, b, w in [(None, 1, 2.0), (1, 1, 3.0), (1, 2, 4.0)]], "q int, a int, b int, weight double")
    factors = [r.factor for r in constant_composition(cells, ["q"], ["a", "b"]).collect()]
    assert factors == pytest.approx([1.0] * 6)
