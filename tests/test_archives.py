"""Archive handling on hand-built ZIPs (contents made up for the test)."""

import datetime
import hashlib
import io
import zipfile

from surveylake.sources.archives import archive_contents, archive_members, archive_summaries


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark, rows):
    ts = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(p, ts, len(c), c) for p, c in rows], "path STRING, modification_time TIMESTAMP, length BIGINT, content BINARY"
    )


CASES = [
    ("landing/2023/HLS_012023.zip", _zip({"X.TXT": b"a\r\nb\rc\nd", "notes.pdf": b"%PDF"})),
    ("landing/2023/HLS_022023.zip", _zip({"readme.pdf": b"%PDF"})),
    ("landing/2023/HLS_032023.zip", _zip({"a.txt": b"1\n", "b.txt": b"2\n"})),
    ("landing/2023/HLS_042023.zip", _zip({"a.txt": b"12345\n"})[:30]),
    ("landing/2024/HLS_012024.zip", _zip({"empty.txt": b""})),
    ("landing/2024/HLS_022024.zip", _zip({"t.txt": b"\n\nlast\n"})),
]


def test_summaries_validity_counts_and_checksums(spark):
    rows = {r.archive_path: r for r in archive_summaries(_archives(spark, CASES)).collect()}
    first = rows["landing/2023/HLS_012023.zip"]
    assert (first.member, first.error, first.linhas) == ("X.TXT", None, 3)
    assert first.sha256 == hashlib.sha256(b"a\r\nb\rc\nd").hexdigest() and first.bytes == len(b"a\r\nb\rc\nd")
    assert rows["landing/2023/HLS_022023.zip"].error == "no_text_member"
    assert rows["landing/2023/HLS_032023.zip"].error == "several_text_members"
    assert rows["landing/2023/HLS_042023.zip"].error == "unreadable"
    assert (rows["landing/2024/HLS_012024.zip"].linhas, rows["landing/2024/HLS_012024.zip"].bytes) == (0, 0)
    assert rows["landing/2024/HLS_022024.zip"].linhas == 3


def test_lines_split_at_lf_only(spark):
    lines = archive_contents(_archives(spark, CASES[:1])).where("line_no IS NOT NULL").orderBy("line_no").collect()
    assert [bytes(r.line) for r in lines] == [b"a\r", b"b\rc", b"d"]
    assert [r.line_no for r in lines] == [1, 2, 3]


def test_lines_of_blank_records_are_kept(spark):
    lines = archive_contents(_archives(spark, CASES[5:6])).where("line_no IS NOT NULL").orderBy("line_no").collect()
    assert [bytes(r.line) for r in lines] == [b"", b"", b"last"]


def test_members_of_documentation_archive(spark):
    docs = _archives(spark, [("landing/documentation/HLS_dictionary_1.zip", _zip({"layout.txt": b"L", "d.csv": b"a,b"}))])
    rows = {r.member: r for r in archive_members(docs).collect()}
    assert set(rows) == {"layout.txt", "d.csv"}
    assert rows["d.csv"].sha256 == hashlib.sha256(b"a,b").hexdigest() and rows["d.csv"].bytes == 3
