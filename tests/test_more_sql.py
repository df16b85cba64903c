"""Dictionary, describe, monitoring and listing jobs against DuckDB."""

import pytest

from surveylake.plans import (
    analysis, dictionary, dictionary_sql, ingestion, ingestion_sql, modelling, monitoring, monitoring_sql, reference_sql,
)
from tests.oracle import assert_matches

JOBS = [
    (dictionary.decode_category_labels, dictionary_sql.DECODE_CATEGORY_LABELS),
    (dictionary.find_label_conflicts, dictionary_sql.FIND_LABEL_CONFLICTS),
    (dictionary.find_orphan_codes, dictionary_sql.FIND_ORPHAN_CODES),
    (analysis.describe_gold_layer, reference_sql.DESCRIBE_GOLD_LAYER),
    (analysis.weighted_describe, reference_sql.WEIGHTED_DESCRIBE),
    (monitoring.classification_metrics, monitoring_sql.CLASSIFICATION_METRICS),
    (monitoring.auc_roc, monitoring_sql.AUC_ROC),
    (monitoring.compare_models, monitoring_sql.COMPARE_MODELS),
    (monitoring.fairness_gaps, monitoring_sql.FAIRNESS_GAPS),
    (monitoring.stage_metrics, monitoring_sql.STAGE_METRICS),
    (monitoring.platform_health, monitoring_sql.PLATFORM_HEALTH),
    (ingestion.resolve_archive_links, ingestion_sql.RESOLVE_ARCHIVE_LINKS),
    (ingestion.read_manifests, ingestion_sql.READ_MANIFESTS),
    (ingestion.verify_bronze_against_manifests, ingestion_sql.VERIFY_BRONZE_AGAINST_MANIFESTS),
    (ingestion.data_freshness, ingestion_sql.DATA_FRESHNESS),
    (modelling.hash_train_test_split, reference_sql.HASH_TRAIN_TEST_SPLIT),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_matches(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_income_quantiles_meet_rank_condition(spark, data_root, folder):
    """Each percentile is an income of its group whose weight below is at most
    p*W and whose weight at or below is at least p*W, within 1% of W."""
    from decimal import Decimal

    from tests.oracle import duckdb_rows

    tables = f"{data_root}/{folder}"
    sql = reference_sql.GOLD_CTE + "\nSELECT alvo, V2007, VD4016, V1028 FROM gold WHERE V1028 IS NOT NULL AND VD4016 IS NOT NULL"
    groups = {}
    for alvo, sex, income, w in duckdb_rows(tables, sql)[1]:
        groups.setdefault((alvo, sex), []).append((income, Decimal(w)))
    got = analysis.approximate_income_quantiles(spark, tables).collect()
    assert {(r.alvo, r.V2007) for r in got} == set(groups)
    assert len(got) == 5 * len(groups)
    for r in got:
        rows = groups[(r.alvo, r.V2007)]
        total = sum(w for _, w in rows)
        p = Decimal(str(r.p))
        below = sum(w for v, w in rows if v < r.value)
        upto = sum(w for v, w in rows if v <= r.value)
        assert r.value in {v for v, _ in rows}
        assert below <= p * total + total / 100 and upto >= p * total - total / 100
