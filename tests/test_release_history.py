"""Replay of releases and their text files; the archives are made up for the test."""

import datetime
import hashlib
import io
import zipfile

from surveylake.plans.release_history import profile_lines, replay_release_history
from surveylake.sources.layers import read_layer
from surveylake.sources.raw_text import scan_raw_lines, write_raw_text


def _zip(text: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("text.txt", text)
    return out.getvalue()


def test_replay_compares_with_its_own_manifests(spark, tmp_path, lake):
    day = lambda n: datetime.datetime(2024, 1, n)
    landed = [
        ("in/HLS_012023.zip", day(1), _zip(b"a\nb\n")),
        ("in/HLS_012023_1.zip", day(2), _zip(b"a\nb\n")),
        ("in/HLS_012023_2.zip", day(3), b"no archive"),
        ("in/HLS_012023_3.zip", day(4), _zip(b"a\nc")),
        ("in/HLS_022023.zip", day(2), b"no archive"),
        ("in/notes.zip", day(1), _zip(b"x")),
    ]
    archives = spark.createDataFrame(landed, "path STRING, modification_time TIMESTAMP, content BINARY")
    archives.write.parquet(str(tmp_path / "archives.parquet"))
    found = {r.path: tuple(r)[1:] for r in replay_release_history(spark, str(tmp_path), lake).collect()}
    old, new = (hashlib.sha256(text).hexdigest() for text in (b"a\nb\n", b"a\nc"))
    assert found == {
        "in/HLS_012023.zip": (2023, 1, "baixado", 2, old, None, False),
        "in/HLS_012023_1.zip": (2023, 1, "sem_mudanca", 2, old, old, False),
        "in/HLS_012023_2.zip": (2023, 1, "erro", None, None, old, False),
        "in/HLS_012023_3.zip": (2023, 1, "substituido", 2, new, old, True),
        "in/HLS_022023.zip": (2023, 2, "erro", None, None, None, False),
    }
    assert sorted(bytes(r.line) for r in read_layer(spark, f"{lake}/bronze").collect()) == [b"a", b"c"]


def test_text_files_keep_bytes_and_order(spark, tmp_path):
    lines = [b"\xe9 z\r", b"", b"abc", b" bc", b"x\ry"]
    rows = [("HLS_012023.txt", i + 1, line) for i, line in enumerate(lines)]
    rows += [("HLS_022023.txt", 1, b"q" * 300)]
    written = spark.createDataFrame(rows, "source_file STRING, line_no BIGINT, line BINARY").repartition(3)
    write_raw_text(written, str(tmp_path / "texts"))
    stored = scan_raw_lines(spark, str(tmp_path / "texts"))
    assert sorted((r.source_file, r.line_no, bytes(r.line)) for r in stored.collect()) == sorted(rows)
    assert sorted(map(tuple, profile_lines(stored).collect())) == [
        ("HLS_012023.txt", 0, 1, 2, ""),
        ("HLS_012023.txt", 3, 4, 1, "\xe9 z"),
        ("HLS_022023.txt", 300, 1, 1, "q" * 200),
    ]
