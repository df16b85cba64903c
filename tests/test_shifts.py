"""Distribution shifts of small samples with distances worked out by hand."""

import pytest

from surveylake.plans.shifts import detect_distribution_shifts, distribution_shifts


def test_distances_by_hand(spark):
    rows = [
        # 2023Q1: codes 1 1 2 NULL, numbers 10 20 30 40
        (2023, 1, 1, 10), (2023, 1, 1, 20), (2023, 1, 2, 30), (2023, 1, None, 40),
        # 2023Q3, compared with 2023Q1: codes 2 3, numbers 30 40
        (2023, 3, 2, 30), (2023, 3, 3, 40),
        # 2024Q1: no codes, numbers as before
        (2024, 1, None, 30), (2024, 1, None, 40),
        # a file without a period takes no part
        (None, None, 1, 99),
    ]
    records = spark.createDataFrame(rows, "file_year INT, file_quarter INT, code INT, number INT")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in distribution_shifts(records, ["code", "number"], ["code"]).collect()}
    assert found == {
        (2023, 3, "code"): (pytest.approx(-0.25), pytest.approx((2 / 3 + 1 / 6 + 1 / 2) / 2)),
        (2023, 3, "number"): (0, pytest.approx(0.5)),
        (2024, 1, "code"): (1, None),
        (2024, 1, "number"): (0, 0),
    }


def test_every_quarter_and_variable_has_a_row(spark, data_root):
    rows = detect_distribution_shifts(spark, f"{data_root}/odd").collect()
    quarters = {(r.ano, r.trimestre) for r in rows}
    assert len(rows) == 23 * len(quarters) > 0
    assert all(r.distance is None or 0 <= r.distance <= 1 for r in rows)
