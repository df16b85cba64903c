"""Reading Bronze text files: LF-only splitting, bytes kept, exact line numbers."""

from surveylake.sources.raw_text import scan_raw_lines


def test_lines_bytes_and_numbers(spark, tmp_path):
    folder = tmp_path / "bronze"
    folder.mkdir()
    # made-up records with a CR LF end, a lone CR and a Latin-1 byte
    (folder / "HLS_012023.txt").write_bytes(b"a\r\nb\rc\n\xe9z\nlast")
    big = b"".join(b"%06d\n" % i for i in range(50_000))
    (folder / "HLS_022023.txt").write_bytes(big)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = scan_raw_lines(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    small = sorted((r.line_no, bytes(r.line)) for r in rows if r.source_file == "HLS_012023.txt")
    assert small == [(1, b"a\r"), (2, b"b\rc"), (3, b"\xe9z"), (4, b"last")]
    numbered = {r.line_no: bytes(r.line) for r in rows if r.source_file == "HLS_022023.txt"}
    assert len(numbered) == 50_000
    assert all(numbered[i + 1] == b"%06d" % i for i in range(50_000))
