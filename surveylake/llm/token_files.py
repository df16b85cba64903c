"""Token ids of a corpus in ORC files that can be read in parallel and by document.

Each row holds a document's ids, which ORC stores in runs and packed bits, and
each file a range of doc_ids in ascending order. Row indexes and Bloom filters on
doc_id let a reader skip stripes and groups of rows. A document's place among all
ids follows from the rows themselves: ``offset`` counts the ids before it in its
file, and the files' totals add up to where each one starts.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from surveylake.llm.byte_bpe import byte_characters
from surveylake.llm.work import new_folder, read_corpus, written
from surveylake.session import join_lookup

DEFINITION_FILE = "word_bpe_49k.json"
END_ID = 1
# Full stops and commas that end a word of ASCII or Latin-1 letters; they are pieces of their own.
STOPS = re.compile(rb"(?:(?<=[a-z0-9])|(?<=\xc3[\xa0-\xb6\xb8-\xbf]))([.,])(?=\s|$)")
# Words whose ids a worker remembers between texts, and texts whose ids it holds at a time.
REMEMBERED_WORDS = 500_000
ROWS_AT_ONCE = 500
FILE_SCHEMA = "doc_id long, file int, offset long, n_tokens int, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class WordEncoder:
    """Ids of texts under a tokenizer that ignores case and never joins characters across white space.

    Texts are cut at white space and each different word is encoded once. Strings of
    special tokens count as ordinary text.
    """

    def __init__(self, definition: str):
        # Spark already runs a worker for each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.shown = dict(enumerate(byte_characters()))
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as 32-bit integers."""
        words = STOPS.sub(rb" \1", text.lower()).split()
        found = list(map(self.known.get, words))
        if None in found:
            new = {word for word, ids in zip(words, found) if ids is None}
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known.clear()
                new = set(words)
            self._learn(new)
            found = map(self.known.__getitem__, words)
        return b"".join(found)

    def _learn(self, words: set[bytes]) -> None:
        others = []
        for word in words:
            text = word.decode("utf-8", "replace")
            if word.isalpha() or text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                # Letters that the tokenizer leaves as they are make one piece, so the merges are all there is to do.
                piece = word.decode("latin-1").translate(self.shown)
                self.known[word] = array("i", [token.id for token in self.model.tokenize(piece)]).tobytes()
            else:
                others.append((word, text))
        encoded = self.tokenizer.encode_batch_fast([text for _, text in others], add_special_tokens=False)
        self.known.update((word, array("i", e.ids).tobytes()) for (word, _), e in zip(others, encoded))


@lru_cache(maxsize=2)
def cached_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def read_definition(path: str) -> str:
    """A tokenizer's definition on the driver's disk; a few MB, so it travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def write_token_files(documents: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Writes the ids of ``documents`` (doc_id, text), each with ``end_id`` after them, as ORC files to the new folder ``path``.

    A null text counts as empty: only the end id is left. Rows with the same
    doc_id stay, in the order of their texts' hashes; null ids come first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    order = ["doc_id", F.xxhash64("text")]
    end = np.array([end_id], np.int32).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, offset = cached_encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            lists = [encoder.encode(t.as_py() or b"") + end for t in batch["text"].cast(pa.binary())]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in lists)])
            columns = [
                batch["doc_id"].cast(pa.int64()),
                pa.array(np.full(len(lists), file, np.int32)),
                pa.array(offset + ends[:-1]),
                pa.array(np.diff(ends).astype(np.int32)),
                pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(lists), np.int32)),
            ]
            offset += int(ends[-1])
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "offset", "n_tokens", "ids"])

    rows = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(encoded, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Columns doc_id, start, n_tokens, ids of all documents; ``start`` counts the ids of those before.

    A filter on doc_id reaches the files, where indexes and Bloom filters skip what it excludes.
    """
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = written(files.select("file", F.coalesce(before, F.lit(0)).alias("first")))
    start = F.col("first") + F.col("offset")
    return join_lookup(rows, files, "file", "inner").select("doc_id", start.alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Columns doc_id, start, n_tokens, ids_crc32: the CRC-32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            octets = memoryview(np.ascontiguousarray(ids.values, "<i4")).cast("B")
            ends = np.asarray(ids.offsets) * 4
            sums = pa.array([zlib.crc32(octets[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tokens = tokens.withColumn("n_tokens", F.col("n_tokens").cast("long"))
    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents' ids to files and returns each one's place, length and checksum as read back."""
    definition = read_definition(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], DEFINITION_FILE))
    path = new_folder(spark)
    write_token_files(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), definition, path)
    return with_checksums(read_token_files(spark, path))
