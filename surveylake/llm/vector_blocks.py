"""Vectors packed into blocks: one row for each partition, for matrix products on whole blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for a vector without null, infinite or NaN components."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(sound, F.lit(False)) & (F.size(vector) > 0)


def pack(df: DataFrame) -> DataFrame:
    """A row (block, ids, matrix) for each partition of ``df`` (id long, vector array<double>).

    The block is the partition's number; shorter vectors are filled up with zeros.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        ids, rows = [], []
        for batch in batches:
            ids += batch["id"].tolist()
            rows += batch["vector"].tolist()
        if ids:
            matrix = np.zeros((len(rows), max(map(len, rows))))
            for i, row in enumerate(rows):
                matrix[i, : len(row)] = row
            octets = np.array(ids, np.int64).tobytes(), matrix.tobytes()
            yield pd.DataFrame({"block": [TaskContext.get().partitionId()], "ids": [octets[0]], "matrix": [octets[1]]})

    return df.mapInPandas(packed, "block int, ids binary, matrix binary")


def unpack(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block, and its vectors as the rows of a matrix."""
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(matrix).reshape(len(numbers), -1)
