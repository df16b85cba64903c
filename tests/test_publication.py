"""Publication jobs against SQL, the law of the gap's parts, and the hiding of cells."""

import pytest

from surveylake.plans import publication, publication_sql
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_protected_rates_match_sql(spark, data_root, lake, folder):
    tables = f"{data_root}/{folder}"
    assert_matches(publication.publish_protected_rates(spark, tables, lake), tables, publication_sql.PUBLISH_PROTECTED_RATES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gap_parts_match_sql_and_add_up(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    parts = publication.decompose_informality_gaps(spark, tables)
    assert_matches(parts, tables, publication_sql.DECOMPOSE_INFORMALITY_GAPS)
    for r in parts.where("gap IS NOT NULL").collect():
        assert r.composition_part + r.rate_part == pytest.approx(r.gap, abs=1e-9)


def test_small_cells_hide_one_more(spark):
    rows = [("a", None, 9), ("a", 1, 9), ("a", 2, 3), ("b", 1, 2), ("b", 2, 2), ("b", 3, 7), ("c", 1, 4), ("c", 2, 4), ("c", 3, 5)]
    cells = spark.createDataFrame(rows, "t STRING, code INT, rows BIGINT")
    hidden = {(r.t, r.code) for r in publication.protect_cells(cells, ["t"], 5).where("hidden").collect()}
    assert hidden == {("a", 2), ("a", None), ("b", 1), ("b", 2), ("b", 3), ("c", 1), ("c", 2)}
