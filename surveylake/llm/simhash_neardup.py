"""Near-duplicate texts by SimHash fingerprints, searched with Golay-code keys.

Every text gets a 64-bit fingerprint from its word shingles; texts with similar
shingles get fingerprints that differ in few bits. To find all fingerprints at
3 or fewer differing bits, each is cut into four segments of 16 bits. Three
errors leave a segment without error whose cyclic successor has one at most
(see ``candidate_keys``). A key therefore joins an exact segment with an index of
its successor: the perfect Golay code (23,12) assigns every word to its nearest
codeword, and a segment is filed under the codewords of all words within one
bit of it. Rows that share a key are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.components import connected_components
from surveylake.llm.work import read_corpus, written

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
# Shingles hashed at a time, and fingerprints of one key compared in one task.
HASHES_AT_ONCE = 1 << 16
BLOCK_ROWS = 2048
GOLAY_POLYNOMIAL = 0b110001110101


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    Words are what ASCII white space separates, with A-Z in lower case. Bit i is
    set if it is set in over half the XXH64 hashes of the shingles, repeats
    included. A text with fewer words has one shingle; a null, empty or blank
    one has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    starts, ends = ends[: max(1, len(words) - shingle_words + 1)], ends[min(shingle_words, len(words)) :]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        j = i + HASHES_AT_ONCE
        hashes = [digest(line[s : e - 1], SEED) for s, e in zip(starts[i:j], ends[i:j])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed longs with the same bits."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [fingerprint(t, shingle_words) for t in texts]
            yield pd.Series(np.array(found, np.uint64).view(np.int64))

    return hashed(text)


@cache
def _codeword_indices() -> np.ndarray:
    """For each 16-bit word, read as a 23-bit one, the 12-bit index of its nearest Golay codeword."""

    def remainders(words: np.ndarray) -> np.ndarray:
        for bit in range(22, 10, -1):
            words = np.where(words >> bit & 1, words ^ GOLAY_POLYNOMIAL << bit - 11, words)
        return words

    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    error_of = np.zeros(1 << 11, np.int64)
    error_of[remainders(errors)] = errors
    words = np.arange(1 << 16)
    return (words ^ error_of[remainders(words)]) >> 11


@cache
def _nearby_indices() -> list[np.ndarray]:
    """For each 16-bit word, the indices of all words within one bit of it."""
    index, words = _codeword_indices(), np.arange(1 << 16)
    flipped = np.stack([index, *(index[words ^ 1 << b] for b in range(16))], axis=1)
    return [np.unique(row) for row in flipped]


def candidate_keys(value: int) -> np.ndarray:
    """Keys of a fingerprint; two fingerprints at 3 or fewer differing bits share one at least.

    Of four segments in a ring with three errors among them, either one is
    exact and the others have one error each, or two or more are exact and at
    most one has several errors, which follows only one of the exact ones.
    """
    segments, near = [value >> 16 * i & 0xFFFF for i in range(4)], _nearby_indices()
    return np.concatenate([(i << 28 | s << 12) + near[segments[(i + 1) % 4]] for i, s in enumerate(segments)])


def _keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for values in batches:
        yield pd.Series([candidate_keys(v) for v in values.tolist()], dtype=object)


def _linked(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of values that chains of links connect, each as its other members and its first."""
    rest = np.unique(values).view(np.uint64)
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        todo, members = [first], []
        while todo and len(rest):
            near = np.bitwise_count(rest ^ todo.pop()) <= max_bits
            if near.any():
                todo.extend(rest[near])
                members.append(rest[near])
                rest = rest[~near]
        if members:
            yield np.concatenate(members).view(np.int64), int(first.view(np.int64))


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at ``max_bits`` or fewer differing bits.

    ``distinct`` has one long column. The edges have the same connected
    components as all links have, but each key yields fewer edges than it has rows.
    Keys with many rows are cut into blocks, and each pair of blocks is one
    row of work, so no task gets an unbounded group.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find up to 3 differing bits")
    rows = distinct.toDF("value").select("value", F.explode(F.pandas_udf(_keys, "array<long>")("value")).alias("key"))
    rows = written(rows)
    shared = rows.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    rows = rows.join(shared.where("n > 1"), "key").select("key", "value", part.alias("part"), "parts")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    rows = rows.select("key", "value", "part", other.alias("other"))
    pairs = rows.groupBy("key", F.least("part", "other"), F.greatest("part", "other")).agg(F.collect_list("value").alias("values"))

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for values in batch["values"] for x in _linked(np.asarray(values, np.int64), max_bits)]
            if found:
                firsts = np.repeat([b for _, b in found], [len(a) for a, _ in found])
                yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": firsts})

    return pairs.select("values").mapInPandas(edges, "a long, b long").distinct()


def group_fingerprints(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns ``value`` and ``component`` for each fingerprint linked to another one."""
    links = link_fingerprints(values.distinct(), max_bits)
    return connected_components(links).toDF("value", "component")


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, fingerprint, component_id.

    ``component_id`` is the smallest doc_id that links reach, the row's own
    included. Rows without words share fingerprint zero. A null doc_id takes
    part, but names a component only if no other id does (then null).
    """
    hashed = written(documents.select("doc_id", fingerprints("text", shingle_words).alias("value")))
    named = hashed.groupBy("value").agg(F.min("doc_id").alias("doc_id"))
    named = named.join(group_fingerprints(hashed.select("value"), max_bits), "value", "left")
    named = written(named.select("value", "doc_id", F.coalesce("component", "value").alias("component")))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("value", "component_id")
    return hashed.join(named, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates: that of the smallest doc_id.

    Rows with a null doc_id stay only if their group has no other; of repeated
    rows one stays. All columns are kept as they are.
    """
    tagged = documents.select(
        F.struct("*").alias("document"),
        fingerprints("text", shingle_words).alias("value"),
        F.monotonically_increasing_id().alias("row"),
    )
    tagged = written(tagged)
    rank = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), F.col("document.doc_id").alias("doc_id"), "row")
    first = tagged.groupBy("value").agg(F.min(rank).alias("first"))
    first = first.join(group_fingerprints(tagged.select("value"), max_bits), "value", "left")
    kept = first.groupBy(F.coalesce("component", "value")).agg(F.min("first").alias("first"))
    return tagged.join(kept.select("first.row"), "row", "left_semi").select("document.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return find_near_duplicates(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
