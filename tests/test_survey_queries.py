"""Survey jobs against DuckDB statements of what they return."""

import pytest

from surveylake.plans import analysis, bronze, layers, reference_sql
from tests.oracle import assert_matches

READ_ONLY = [
    (analysis.informality_rate_by_sex_from_raw, reference_sql.INFORMALITY_RATE_BY_SEX),
    (analysis.weighted_informality_rate, reference_sql.WEIGHTED_INFORMALITY_RATE),
    (analysis.weighted_rate_by_cut, reference_sql.WEIGHTED_RATE_BY_CUT),
    (analysis.weighted_crosstab_household_role, reference_sql.WEIGHTED_CROSSTAB_HOUSEHOLD_ROLE),
    (analysis.informality_trend_by_quarter, reference_sql.INFORMALITY_TREND_BY_QUARTER),
    (analysis.informality_rate_by_state, reference_sql.INFORMALITY_RATE_BY_STATE),
    (analysis.weighted_rate_by_sex_and_race, reference_sql.WEIGHTED_RATE_BY_SEX_AND_RACE),
    (analysis.informality_rate_by_age_band, reference_sql.INFORMALITY_RATE_BY_AGE_BAND),
    (analysis.population_totals_by_period, reference_sql.POPULATION_TOTALS_BY_PERIOD),
    (analysis.weighted_income_by_group, reference_sql.WEIGHTED_INCOME_BY_GROUP),
    (analysis.income_gap_formal_informal, reference_sql.INCOME_GAP_FORMAL_INFORMAL),
    (analysis.compare_target_definitions, reference_sql.COMPARE_TARGET_DEFINITIONS),
    (analysis.group_balance, reference_sql.GROUP_BALANCE),
    (analysis.find_small_cells, reference_sql.FIND_SMALL_CELLS),
    (bronze.decode_fixed_width, reference_sql.DECODE_FIXED_WIDTH),
    (bronze.check_decode_quality, reference_sql.CHECK_DECODE_QUALITY),
    (bronze.nullify_special_codes, reference_sql.NULLIFY_SPECIAL_CODES),
    (bronze.drop_duplicate_records, reference_sql.DROP_DUPLICATE_RECORDS),
    (bronze.find_missing_periods, reference_sql.FIND_MISSING_PERIODS),
    (layers.label_informality, reference_sql.LABEL_INFORMALITY),
    (layers.label_contribution_proxy, reference_sql.LABEL_CONTRIBUTION_PROXY),
    (layers.derive_region, reference_sql.DERIVE_REGION),
    (layers.reconcile_layers, reference_sql.RECONCILE_LAYERS),
    (layers.null_audit, reference_sql.NULL_AUDIT),
    (layers.duplicate_rate, reference_sql.DUPLICATE_RATE),
]

WRITING = [
    (layers.build_silver_layer, reference_sql.BUILD_SILVER_LAYER),
    (layers.build_gold_layer, reference_sql.BUILD_GOLD_LAYER),
    (layers.quarantine_bad_records, reference_sql.QUARANTINE_BAD_RECORDS),
    (layers.union_periods_across_layouts, reference_sql.UNION_PERIODS_ACROSS_LAYOUTS),
    (layers.resume_interrupted_refresh, reference_sql.RESUME_INTERRUPTED_REFRESH),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", READ_ONLY, ids=[j.__name__ for j, _ in READ_ONLY])
def test_read_only_job(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_matches(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", WRITING, ids=[j.__name__ for j, _ in WRITING])
def test_writing_job(spark, data_root, lake, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_matches(job(spark, tables, lake_dir=lake), tables, sql)


def test_inspect_latest_period(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = bronze.inspect_latest_period(spark, tables).collect()
    assert len(rows) == 10
    assert {r.source_file for r in rows} == {"HLS_042025.txt"}
    assert [r.line_no for r in rows] == sorted(r.line_no for r in rows)
    assert all(len(r.head) == min(200, r.n_bytes) for r in rows)


def test_preview_unknown_file_is_empty(spark, data_root):
    assert bronze.preview_records(spark, f"{data_root}/sf0.01", source_file="nope.txt").count() == 0


def test_rerun_leaves_silver_unchanged(spark, data_root, lake):
    tables = f"{data_root}/sf0.001"
    first = sorted(map(tuple, layers.build_silver_layer(spark, tables, lake_dir=lake).collect()))
    second = sorted(map(tuple, layers.build_silver_layer(spark, tables, lake_dir=lake).collect()))
    assert first == second and len(first) > 0


def test_reconcile_law(spark, data_root):
    rows = layers.reconcile_layers(spark, f"{data_root}/odd").collect()
    by_period = {}
    for r in rows:
        by_period.setdefault((r.ano, r.trimestre), []).append(r)
    for items in by_period.values():
        b, s, g = items[0].bronze_rows, items[0].silver_rows, items[0].gold_rows
        assert b - s == sum(r.n for r in items if r.stage == "silver")
        assert s - g == sum(r.n for r in items if r.stage == "gold")
