"""Byte-level BPE: texts to token ids with character offsets, and back.

The vocabulary is a rank file: a line for each token with its bytes in base64
and its rank, which is also its id. Texts are cut by a split pattern, and the
``tokenizers`` library encodes each match. It works on characters, so every
byte is written as one printable character (``byte_characters``); decoding looks
up the bytes of each id.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from tokenizers import models

from surveylake.llm.work import read_corpus

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_RUN = re.compile(r" \s|\s ")
# Words whose ids a worker remembers between texts, and texts whose ids it holds at a time.
REMEMBERED_WORDS = 500_000
ROWS_AT_ONCE = 500


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is one, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ByteBPE:
    """Encoder and decoder for the bytes of a rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        shown = byte_characters()
        name = {token: "".join(shown[b] for b in token) for token in ranks}
        merges = [
            (name[token[:i]], name[token[i:]])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        vocabulary = {name[token]: rank for token, rank in ranks.items()}
        # A piece that is a token as a whole gets its id without merging.
        self.model = models.BPE(vocabulary, merges, ignore_merges=True)
        self.shown = dict(enumerate(shown))
        self.split = regex.compile(pattern)
        table = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        self.token_bytes = pa.array(table, pa.large_binary())
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text's tokens.

        No token holds a space after a visible character, so a text can be cut
        before every space between two of them, and recurring words are
        encoded once. White space in a row needs the whole text.
        """
        if SPACE_RUN.search(text):
            return np.frombuffer(self._ids(text), np.int32)
        first, *words = text.split(" ")
        known = self.known
        if new := [w for w in set(words) if w not in known]:
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = set(words)
            known.update((w, self._ids(" " + w)) for w in new)
        return np.frombuffer(self._ids(first) + b"".join(map(known.__getitem__, words)), np.int32)

    def _ids(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers, which take a tenth of the memory of a list."""
        ids, shown, tokenize = array("i"), self.shown, self.model.tokenize
        for piece in self.split.finditer(text):
            as_bytes = piece[0].encode("utf-8", "replace").decode("latin-1").translate(shown)
            ids.extend([token.id for token in tokenize(as_bytes)])
        return ids.tobytes()

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Bytes of each list of ids; any part of an encoding gives its exact bytes."""
        tokens = self.token_bytes.take(ids.flatten())
        ends = np.frombuffer(tokens.buffers()[1], np.int64)[tokens.offset :][: len(tokens) + 1]
        lists = np.asarray(ids.offsets) - ids.offsets[0].as_py()
        bounds = pa.py_buffer(ends[lists].copy() if len(tokens) else np.zeros(len(ids) + 1, np.int64))
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, bounds, tokens.buffers()[2]])

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """First character and end of each token in the text, a row each.

        A character that is split between tokens belongs to each of them.
        """
        octets = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        # Character of every byte: a new one begins at each byte that doesn't continue one.
        character = np.cumsum((octets & 0xC0) != 0x80) - 1
        ends = np.cumsum(pc.binary_length(self.token_bytes.take(pa.array(ids))).to_numpy(zero_copy_only=False))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        return np.stack([character[starts], character[ends.astype(np.int64) - 1] + 1], axis=1) if len(ids) else np.zeros((0, 2), int)


@lru_cache(maxsize=2)
def cached_coder(rank_file: bytes, pattern: str) -> ByteBPE:
    return ByteBPE(rank_file, pattern)


def read_ranks(path: str) -> bytes:
    """The content of a rank file on the driver's disk; under a few MB, so it travels with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def _with_column(df: DataFrame, name: str, kind, make) -> DataFrame:
    """``df`` with the column that ``make`` derives from each Arrow batch, in place of any of that name."""
    columns = [c for c in df.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), make(batch)], [*columns, name])

    fields = [df.schema[c] for c in columns]
    return df.mapInArrow(run, StructType([*fields, StructField(name, kind)]))


def encode_texts(
    df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``df`` with a column of token ids; a null text counts as empty and has none."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batch: pa.RecordBatch) -> pa.Array:
        coder = cached_coder(shared.value, pattern)
        lists = [coder.encode(t.as_py() or "") for t in batch.column(text)]
        ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*lists, np.zeros(0, np.int32)]), pa.int32()))

    return _with_column(df, ids, ArrayType(IntegerType()), encoded)


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the UTF-8 bytes of its token ids; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def made(batch: pa.RecordBatch) -> pa.Array:
        lists = pc.fill_null(batch.column(ids), pa.scalar([], pa.list_(pa.int32())))
        return cached_coder(shared.value, SPLIT_PATTERN).decode(lists).cast(pa.binary())

    return _with_column(df, decoded, BinaryType(), made)


def decoded_text(octets: bytes) -> str:
    """Text of a run of tokens that may begin or end within a character.

    What is left of a split character shows as one U+FFFD at that end.
    """
    return octets.decode("utf-8", "replace")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    documents = encode_texts(read_corpus(spark, tables_dir, "documents", "doc_id", "text"), ranks)
    return decode_ids(documents.drop("text"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
