"""Exact search for the vectors with the highest inner products, by histogram selection.

Every query is scored against all vectors, in pairs of blocks. Scores are
integers, so histograms can close in on each query's k-th highest score: each
pass counts the scores in the bins of the current range and goes on with the bin
that holds the k-th. A last pass returns only the scores from there on, and ties
go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from surveylake.llm.vector_blocks import pack, unpack, usable
from surveylake.llm.work import read_corpus, written

SCALE = 1024
BLOCK_ROWS = 8192
QUERY_BLOCK_ROWS = 1024
BINS = 4096
# Groups of vector blocks that each get a copy of all queries; as many tasks can share the work.
GROUPS = 64


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact at any size; beyond 64 bits they stay at the limit."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * width < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    exact = np.frompyfunc(int, 1, 1)
    return np.clip(exact(queries) @ exact(vectors).T, -(2**63), 2**63 - 1).astype(np.int64)


def _count(scores: np.ndarray, low: np.ndarray, width: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, bin and count of the highest bins that hold k of these scores.

    Lower bins can't hold the k-th of all scores. Scores above the range are in the last bin.
    """
    bins = np.clip((scores - low[:, None]) // width[:, None], -1, BINS)
    counts = np.zeros((len(scores), BINS + 2), np.int64)
    np.add.at(counts, (np.arange(len(scores))[:, None], bins + 1), 1)
    above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
    query, at = np.nonzero((counts > 0) & (above < k))
    return query, at - 1, counts[query, at]


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query: query_id, rank (from 1), vec_id, score.

    Both tables have the columns id (long) and vector (array of whole numbers
    as doubles). Each query row is also a row of ``vectors``, which it doesn't find;
    other rows with its id it does. Repeated query rows each have their own
    ranks. Shorter vectors count as filled up with zeros. Ties go to the smaller id.
    """
    n = vectors.count()
    blocks = max(1, -(-n // BLOCK_ROWS))
    groups = min(blocks, GROUPS)
    rows = written(pack(vectors.select("id", "vector").repartition(blocks)))
    asked = pack(queries.select("id", "vector").repartition(max(1, -(-queries.count() // QUERY_BLOCK_ROWS))))
    asked = written(asked.toDF("query_block", "query_ids", "queries"))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    bound = min(int(vectors.agg(F.max(squares)).first()[0] or 0) + 1, 2**62)
    # No score lies outside -bound .. bound, as no product exceeds the largest square.
    width = 1
    while width * BINS <= 2 * bound:
        width *= BINS
    limits = None

    def passed(work: Callable, schema: str) -> DataFrame:
        limited = limits is not None
        sought = asked.join(limits, "query_block") if limited else asked
        copies = sought.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        # The copies of the queries outgrow any broadcast, though the queries look small, so both sides are shuffled.
        pairs = rows.withColumn("group", F.col("block") % groups).join(copies.hint("merge"), "group")

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for pair in batch.itertuples():
                    (ids, matrix), (query_ids, asked_) = unpack(pair.ids, pair.matrix), unpack(pair.query_ids, pair.queries)
                    low = np.full(len(query_ids), -bound)
                    if limited:
                        low[[x["query"] for x in pair.limits]] = [x["low"] for x in pair.limits]
                    found = work(_scores(asked_, matrix), low, ids, query_ids, asked_)
                    yield pd.DataFrame(found | {"query_block": pair.query_block})

        return pairs.mapInPandas(run, f"query_block int, query int, {schema}")

    while width >= 1:

        def counted(scores, low, *_, width=width) -> dict:
            query, at, count = _count(scores, low, np.full(len(low), width), k + 1)
            return {"query": query, "low": np.where(at < 0, -bound, low[query] + at * width), "n": count}

        bins = passed(counted, "low long, n long").groupBy("query_block", "query", "low").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query_block", "query").orderBy(F.desc("low"))
        reached = bins.withColumn("total", F.sum("n").over(down)).groupBy("query_block", "query")
        # The bin that holds the k-th score, or the lowest of all if there are fewer.
        low = F.coalesce(F.max(F.when(F.col("total") > k, F.col("low"))), F.lit(-bound))
        kth = reached.agg(low.alias("low")).groupBy("query_block")
        limits = written(kth.agg(F.collect_list(F.struct("query", "low")).alias("limits")))
        width //= BINS

    def kept(scores, low, ids, query_ids, asked_) -> dict:
        query, at = np.nonzero(scores >= low[:, None])
        order = np.lexsort((ids[at], -scores[query, at], query))
        query, at = query[order], at[order]
        first = np.searchsorted(query, query)
        query, at = (x[np.arange(len(query)) - first <= k] for x in (query, at))
        own = (ids[at] == query_ids[query]) & (scores[query, at] == np.diagonal(_scores(asked_, asked_))[query])
        return {"query": query, "query_id": query_ids[query], "vec_id": ids[at], "score": scores[query, at], "own": own}

    found = passed(kept, "query_id long, vec_id long, score long, own boolean")
    each = Window.partitionBy("query_block", "query")
    place = F.row_number().over(each.orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("place", place).where(F.col("place") <= k + 1)
    found = found.withColumn("own_place", F.min(F.when(F.col("own"), F.col("place"))).over(each))
    after = F.coalesce(F.col("place") > F.col("own_place"), F.lit(False)).cast("int")
    found = found.where("own_place is null or place <> own_place").withColumn("rank", F.col("place") - after)
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every hundredth embedding, by inner product in steps of 1/1024."""
    table = read_corpus(spark, tables_dir, "embeddings", "vec_id", "embedding").where("vec_id is not null")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    vectors = written(table.where(usable("embedding")).select(F.col("vec_id").alias("id"), whole.alias("vector")))
    return top_scores(vectors, vectors.where("id % 100 = 0"), k)
