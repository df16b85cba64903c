"""Release archives: ZIP files holding one fixed-width text member each.

A ZIP cannot be split, so each archive is handled whole by one task, but its
member is streamed in 1 MiB chunks: lines leave the task in bounded Arrow
batches, and the SHA-256 and line count are computed in the same pass.  Only
the archive rows cross from the JVM to Python, over Arrow.
"""

from __future__ import annotations

import sys

import hashlib
import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.presets import FILE_PREFIX

CHUNK = 1 << 20
LINES_PER_BATCH = 8192

CONTENT_SCHEMA = pa.schema(
    [
        ("archive_path", pa.string()),
        ("member", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.binary()),
        ("error", pa.string()),
        ("bytes", pa.int64()),
        ("linhas", pa.int64()),
        ("sha256", pa.string()),
    ]
)
CONTENT_DDL = (
    "archive_path STRING, member STRING, line_no BIGINT, line BINARY, error STRING, "
    "bytes BIGINT, linhas BIGINT, sha256 STRING"
)

MEMBER_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("member", pa.string()),
        ("bytes", pa.int64()),
        ("sha256", pa.string()),
        ("content", pa.binary()),
        ("error", pa.string()),
    ]
)
MEMBER_DDL = "archive STRING, member STRING, bytes BIGINT, sha256 STRING, content BINARY, error STRING"


def file_name(path) -> F.Column:
    """Last component of a path."""
    return F.regexp_extract(path, r"([^/]+)$", 1)


def period_archive_pattern(prefix: str = FILE_PREFIX) -> str:
    return rf"^{prefix}_0[1-4][0-9]{{4}}(_[0-9]+)?[.]zip$"


def period_archives(archives: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Archive rows whose file name is a period archive (plain or revised)."""
    return archives.where(file_name(F.col("path")).rlike(period_archive_pattern(prefix)))


def text_member(zf: zipfile.ZipFile) -> tuple[str | None, str | None]:
    """The single member whose name ends in .txt (any case), or an error."""
    names = [i.filename for i in zf.infolist() if not i.is_dir() and i.filename.lower().endswith(".txt")]
    if not names:
        return None, "no_text_member"
    if len(names) > 1:
        return None, "several_text_members"
    return names[0], None


class _Batch:
    def __init__(self, schema: pa.Schema):
        self.schema = schema
        self.cols = {f.name: [] for f in schema}

    def add(self, **values):
        for name, col in self.cols.items():
            col.append(values.get(name))

    def __len__(self):
        return len(self.cols["archive_path"]) if "archive_path" in self.cols else len(next(iter(self.cols.values())))

    def flush(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(self.cols, schema=self.schema)
        self.cols = {f.name: [] for f in self.schema}
        return batch


# What reading a damaged, encrypted or unusually compressed archive raises.
DAMAGED = (zipfile.BadZipFile, zlib.error, OSError, ValueError, EOFError, RuntimeError)


def _spread(archives: DataFrame) -> DataFrame:
    """Archives dealt out to as many tasks as a shuffle has, however few files hold them."""
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path", "content").repartition(tasks, "path")


def _stream_member(zf: zipfile.ZipFile, member: str, with_lines: bool):
    """Yield ("line", line_no, bytes) items, then ("end", size, lines, sha256)."""
    digest = hashlib.sha256()
    size = 0
    count = 0
    last = b""
    pending = b""
    with zf.open(member) as src:
        while True:
            chunk = src.read(CHUNK)
            if not chunk:
                break
            digest.update(chunk)
            size += len(chunk)
            count += chunk.count(b"\n")
            last = chunk[-1:]
            if with_lines:
                parts = (pending + chunk).split(b"\n")
                pending = parts.pop()
                for part in parts:
                    yield ("line", part)
    if size > 0 and last != b"\n":
        count += 1
        if with_lines:
            yield ("line", pending)
    yield ("end", size, count, digest.hexdigest())


def _contents(batches: Iterator[pa.RecordBatch], with_lines: bool) -> Iterator[pa.RecordBatch]:
    out = _Batch(CONTENT_SCHEMA)
    for batch in batches:
        paths = batch.column("path")
        contents = batch.column("content")
        for i in range(batch.num_rows):
            path = paths[i].as_py()
            try:
                zf = zipfile.ZipFile(io.BytesIO(contents[i].as_buffer()))
                member, error = text_member(zf)
            except DAMAGED:
                member, error, zf = None, "unreadable", None
            if error:
                out.add(archive_path=path, member=None, error=error)
                continue
            line_no = 0
            try:
                for item in _stream_member(zf, member, with_lines):
                    if item[0] == "line":
                        line_no += 1
                        out.add(archive_path=path, member=member, line_no=line_no, line=item[1])
                        if len(out) >= LINES_PER_BATCH:
                            yield out.flush()
                    else:
                        out.add(archive_path=path, member=member, bytes=item[1], linhas=item[2], sha256=item[3])
            except DAMAGED:
                out.add(archive_path=path, member=member, error="unreadable")
            if len(out) >= LINES_PER_BATCH:
                yield out.flush()
    if len(out):
        yield out.flush()


def archive_contents(archives: DataFrame, with_lines: bool = True) -> DataFrame:
    """Stream each archive's text member.

    Rows with ``line_no`` carry one record each (split at LF only, the LF
    removed, a final record without LF kept).  Each archive also gives one row
    without ``line_no``: its text member's size, line count and SHA-256, or
    the error that makes it invalid (unreadable, no_text_member,
    several_text_members).
    """
    return _spread(archives).mapInArrow(lambda it: _contents(it, with_lines), CONTENT_DDL)


def archive_summaries(archives: DataFrame) -> DataFrame:
    """One row per archive: member, size, line count and SHA-256, or its error."""
    return archive_contents(archives, with_lines=False).where(F.col("line_no").isNull()).drop("line_no", "line")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = _Batch(MEMBER_SCHEMA)
        paths = batch.column("path")
        contents = batch.column("content")
        for i in range(batch.num_rows):
            path = paths[i].as_py()
            name = path.rsplit("/", 1)[-1]
            try:
                zf = zipfile.ZipFile(io.BytesIO(contents[i].as_buffer()))
                infos = [info for info in zf.infolist() if not info.is_dir()]
            except DAMAGED:
                out.add(archive=name, error="unreadable")
                continue
            for info in infos:
                try:
                    data = zf.read(info.filename)
                except DAMAGED:
                    out.add(archive=name, member=info.filename, error="unreadable")
                    continue
                out.add(
                    archive=name, member=info.filename, bytes=len(data),
                    sha256=hashlib.sha256(data).hexdigest(), content=data,
                )
            yield out.flush()


def archive_members(archives: DataFrame) -> DataFrame:
    """Every member of each archive with its size, SHA-256 and bytes
    (documentation archives are small, so members are kept whole)."""
    return _spread(archives).mapInArrow(_members, MEMBER_DDL)


def read_landed_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Archives landed on storage, read as ``binaryFile`` (one file per row)."""
    return spark.read.format("binaryFile").load(pattern).select("path", "modificationTime", "length", "content").withColumnRenamed(
        "modificationTime", "modification_time"
    )


# Executors run these functions without the package installed: ship the
# module's code with the task instead of a reference to it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
