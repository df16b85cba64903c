"""Release archives carried through all layers; one archive is altered by the test."""

import io
import os
import zipfile

import pandas as pd

from surveylake.plans.releases import load_archives_through_gold


def _figures(spark, tables, lake):
    return {(r.ano, r.trimestre): tuple(r)[2:] for r in load_archives_through_gold(spark, tables, lake).collect()}


def _emptied(content: bytes) -> bytes:
    """The same archive with an empty text member."""
    old = zipfile.ZipFile(io.BytesIO(content))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, b"" if name.lower().endswith(".txt") else old.read(name))
    return out.getvalue()


def test_changed_archive_changes_only_its_period(spark, data_root, tmp_path, lake):
    source, tables = f"{data_root}/sf0.01", tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(source):
        if name != "archives.parquet":
            os.symlink(f"{source}/{name}", tables / name)
    archives = spark.read.parquet(f"{source}/archives.parquet")
    archives.write.parquet(str(tables / "archives.parquet"))
    before = _figures(spark, str(tables), lake)
    assert len(before) == 12
    for status, lines, silver, gold, rate in before.values():
        if status == "erro":
            assert (lines, silver, gold, rate) == (None,) * 4
        else:
            assert lines >= silver >= gold >= 0
    period = max((p for p in before if before[p][0] != "erro"), key=lambda p: before[p][3])
    assert before[period][3] > 0

    rows = pd.read_parquet(f"{source}/archives.parquet")
    ours = rows.path.str.contains(f"_0{period[1]}{period[0]}")
    rows.loc[ours, "content"] = rows.loc[ours, "content"].map(_emptied)
    changed = spark.createDataFrame(rows[["path", "content"]], "path STRING, content BINARY")
    changed = archives.drop("content").join(changed, "path").select(*archives.columns)
    altered = tmp_path / "altered"
    altered.mkdir()
    for name in os.listdir(source):
        if name != "archives.parquet":
            os.symlink(f"{source}/{name}", altered / name)
    changed.write.parquet(str(altered / "archives.parquet"))
    after = _figures(spark, str(altered), lake)
    assert after.pop(period)[1:] == (0, 0, 0, None)
    before.pop(period)
    assert after == before
