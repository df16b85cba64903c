"""Ingestion jobs on the landed archives, against a plain-Python reading."""

import hashlib
import io
import zipfile

import pandas as pd

from surveylake.plans import ingestion
from surveylake.sources.layers import read_layer
from surveylake.streaming.landing_watch import watch_landing_archives


def _expected(data_root):
    """(path -> (member, linhas, sha256)) for valid period archives, by zipfile."""
    df = pd.read_parquet(f"{data_root}/sf0.01/archives.parquet")
    out = {}
    for path, content in zip(df.path, df.content):
        name = path.rsplit("/", 1)[-1]
        if not name.startswith("HLS_0") or "dictionary" in name:
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            texts = [n for n in zf.namelist() if n.lower().endswith(".txt")]
            if len(texts) != 1:
                continue
            data = zf.read(texts[0])
        except zipfile.BadZipFile:
            continue
        lines = data.count(b"\n") + (1 if data and not data.endswith(b"\n") else 0)
        out[path] = (texts[0], lines, hashlib.sha256(data).hexdigest())
    return out


def test_counts_and_checksums_match_plain_reading(spark, data_root):
    tables = f"{data_root}/sf0.01"
    expected = _expected(data_root)
    counts = {r.archive_path: (r.member, r.linhas) for r in ingestion.count_records_per_file(spark, tables).collect()}
    sums = {r.archive_path: r.sha256 for r in ingestion.checksum_extracted_texts(spark, tables).collect()}
    assert counts == {p: (m, n) for p, (m, n, _) in expected.items()}
    assert sums == {p: s for p, (_, _, s) in expected.items()}


def test_unzip_rows_and_errors(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = ingestion.unzip_period_archives(spark, tables).collect()
    expected = _expected(data_root)
    per = {}
    for r in rows:
        if r.error is None:
            per[r.archive_path] = per.get(r.archive_path, 0) + 1
    assert per == {p: n for p, (_, n, _) in expected.items()}
    assert {r.error for r in rows if r.error} <= {"unreadable", "no_text_member", "several_text_members"}


def test_statuses_and_idempotent_load(spark, data_root, lake):
    tables = f"{data_root}/sf0.01"
    first = {(r.ano, r.trimestre): r for r in ingestion.ingest_quarterly_archives(spark, tables, lake).collect()}
    assert len(first) == 12
    assert {r.status for r in first.values()} == {"baixado", "sem_mudanca", "substituido", "erro"}
    bronze = read_layer(spark, f"{lake}/bronze")
    bronze_rows = bronze.count()
    counts = {(r.file_year, r.file_quarter): r["count"] for r in bronze.groupBy("file_year", "file_quarter").count().collect()}
    for key, r in first.items():
        if r.status == "erro":
            assert key not in counts and r.sha256 is None
        else:
            assert counts[key] == r.linhas
    again = {(r.ano, r.trimestre): tuple(r) for r in ingestion.ingest_quarterly_archives(spark, tables, lake).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}
    # The rerun rewrites each loaded period, so the table is listed afresh.
    assert read_layer(spark, f"{lake}/bronze").count() == bronze_rows
    manifests = spark.read.json(f"{lake}/bronze_manifests")
    assert manifests.count() == sum(1 for r in first.values() if r.status != "erro")


def test_summary_lists_failed_periods(spark, data_root):
    row = ingestion.summarize_load_statuses(spark, f"{data_root}/sf0.01").first()
    assert row.novos + row.substituidos + row.sem_mudanca + row.erros == 12
    assert len(row.failed) == row.erros and row.failed == sorted(row.failed)


def test_stream_watcher_equals_batch(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    batch = {tuple(r) for r in ingestion.ingest_quarterly_archives(spark, tables, str(tmp_path / "a")).collect()}
    stream = {tuple(r) for r in watch_landing_archives(spark, tables, str(tmp_path / "b")).collect()}
    assert stream <= batch and len(stream) > 0
    replay = {tuple(r) for r in watch_landing_archives(spark, tables, str(tmp_path / "b")).collect()}
    assert replay == stream


def test_revision_diff_is_consistent(spark, data_root):
    for r in ingestion.diff_period_revisions(spark, f"{data_root}/sf0.01").collect():
        assert r.common + r.only_plain == r.plain_lines
        assert r.common + r.only_revised == r.revised_lines


def test_period_changes_follow_checksums(spark, data_root):
    """Status of each period from the resolved archive's text checksum (read by
    zipfile) and the period's latest valid manifest."""
    tables = f"{data_root}/sf0.01"
    sums = {p: s for p, (_, _, s) in _expected(data_root).items()}
    archives = pd.read_parquet(f"{tables}/archives.parquet", columns=["path", "modification_time"])
    archives["name"] = archives.path.str.rsplit("/", n=1).str[-1]
    latest = archives.sort_values(["modification_time", "path"]).groupby("name").path.last().to_dict()
    links = {(r.ano, r.trimestre): r.archive_name for r in ingestion.resolve_archive_links(spark, tables).collect()}
    manifests = {}
    # The latest load wins; a manifest without a load time counts as oldest.
    def load_order(r):
        return (r.load_timestamp is not None, r.load_timestamp or 0, r.path)

    for r in sorted(ingestion.read_manifests(spark, tables).where("valid").collect(), key=load_order):
        manifests[(r.ano, r.trimestre)] = r.sha256
    rows = ingestion.classify_period_changes(spark, tables).collect()
    assert {(r.ano, r.trimestre) for r in rows} == set(links)
    for r in rows:
        name = links[(r.ano, r.trimestre)]
        new = sums.get(latest.get(name)) if name else None
        old = manifests.get((r.ano, r.trimestre))
        assert (r.new_sha256, r.old_sha256) == (new, old)
        status = "erro" if new is None else "baixado" if old is None else "sem_mudanca" if old == new else "substituido"
        assert r.status == status
