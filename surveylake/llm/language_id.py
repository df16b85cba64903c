"""Language identification with string kernels.

Texts are compared by the n-grams of 1 to 3 letters that both contain (the
blended-spectrum presence kernel, divided by the norms). Landmark texts map each
text to a few hundred coordinates (Nyström's method), and ridge regression on
those coordinates gives one score per language. The kernel is linear in the
presence vector, so landmarks and regression fold into one matrix, and a batch of
texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.work import bounded_sample, read_corpus, written

UNKNOWN = "und"
MAX_GRAM = 3
# Slots of the presence vector; n-grams are hashed into them.
SLOTS = 1 << 14
# Texts are compared in stretches of so many characters, as a very long text contains nearly every n-gram.
STRETCH = 4096
STRETCHES_AT_ONCE = 128
TRAINING_DOCUMENTS = 2000
TRAINING_TASKS = 16
LANDMARKS = 256
RIDGE = 0.1
# Below this score a text resembles no learned language.
LEAST_SCORE = 0.1


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def presence(stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 0/1 row for each stretch with the slots of its n-grams, and its number of letters.

    Letters are lower-cased; anything between letters counts as one separator.
    """
    lowered = [s.lower() for s in stretches]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    rows = np.repeat(np.arange(len(lowered)), [len(s) for s in lowered])
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    codes, rows, letter = np.where(letter, codes, 0)[kept], rows[kept], letter[kept]
    found = np.zeros((len(lowered), SLOTS), np.float32)
    grams = np.zeros(len(codes), np.uint32)
    for n in range(MAX_GRAM):
        grams = (grams[: len(codes) - n] * np.uint32(0x01000193)) ^ codes[n:]
        whole = rows[: len(grams)] == rows[n:]
        slots = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
        found.reshape(-1)[(rows[n:] * SLOTS + slots)[whole]] = 1
    return found, np.bincount(rows[letter], minlength=len(lowered))


def features(texts: Iterable[str]) -> np.ndarray:
    """A row for each whole text: the mean of its stretches' unit vectors, weighted by their letters."""
    rows = []
    for text in texts:
        total, letters = np.zeros(SLOTS, np.float32), 0
        stretches = _stretches(text)
        while some := list(islice(stretches, STRETCHES_AT_ONCE)):
            found, n = presence(some)
            total += (n / np.sqrt(np.maximum(found.sum(axis=1), 1))) @ found
            letters += n.sum()
        rows.append(total / max(letters, 1))
    return np.array(rows, np.float32).reshape(-1, SLOTS)


def _stretches(text: str) -> Iterator[str]:
    """The whole text in stretches that overlap, so that no n-gram is lost."""
    for i in range(0, max(1, len(text) - MAX_GRAM + 1), STRETCH):
        yield text[i : i + STRETCH + MAX_GRAM - 1]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row for each slot, a column for each language

    def score(self, texts: Iterable[str | None]) -> pd.DataFrame:
        """Language and score of each text: the mean over its stretches, weighted by their letters."""
        texts = [t or "" for t in texts]
        totals = np.zeros((len(texts), len(self.languages)))
        letters = np.zeros(len(texts), np.int64)
        owners: list[int] = []
        waiting: list[str] = []

        def add() -> None:
            found, n = presence(waiting)
            norms = np.sqrt(np.maximum(found.sum(axis=1), 1))
            np.add.at(totals, owners, found @ self.weights * (n / norms)[:, None])
            np.add.at(letters, owners, n)
            owners.clear(), waiting.clear()

        for i, text in enumerate(texts):
            for stretch in _stretches(text):
                owners.append(i)
                waiting.append(stretch)
                if len(waiting) == STRETCHES_AT_ONCE:
                    add()
        if waiting:
            add()
        known = (letters > 0) & bool(self.languages)
        if not self.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        means = totals / np.maximum(letters, 1)[:, None]
        names = np.array(self.languages, object)[means.argmax(axis=1)]
        return pd.DataFrame(
            {"lang_pred": np.where(known, names, UNKNOWN), "score": np.where(known, means.max(axis=1).clip(0, 1), 0.0)}
        )


def solve(landmarks: np.ndarray, products: np.ndarray, languages: list[str]) -> LanguageModel:
    """Ridge regression of the languages on the texts' coordinates, from ``products`` of their features and the landmarks'."""
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    sound = values > 1e-6 * values.max()
    whiten = vectors[:, sound] / np.sqrt(values[sound])
    points, names = products @ whiten, sorted(set(languages))
    one_hot = (np.array(languages, object)[:, None] == np.array(names, object)).astype(float)
    ridge = points.T @ points + RIDGE * np.eye(points.shape[1])
    weights = landmarks.T @ (whiten @ np.linalg.solve(ridge, points.T @ one_hot))
    return LanguageModel(names, weights.astype(np.float32))


def train(documents: DataFrame, rows: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on at most ``rows`` documents (doc_id, text, lang), the languages taking turns.

    Rows with a null in any of the three and texts without letters don't take part.
    Texts are used whole and stay with the tasks: the driver gets the features of
    ``LANDMARKS`` texts and, for the others, their products with those.
    """
    known = documents.select("doc_id", "text", "lang").where("lang is not null")
    sample = bounded_sample(known, "doc_id", rows, stratum="lang").where(F.rlike("text", F.lit(r"\p{L}")))
    sample = written(sample.select("lang", "text", F.xxhash64("doc_id").alias("order")).repartition(TRAINING_TASKS, "order"))

    def landmark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [row.tobytes() for row in features(batch["text"])]})

    first = sample.orderBy("order", "lang").limit(LANDMARKS).repartition(TRAINING_TASKS, "order")
    found = [np.frombuffer(r[0], np.float32) for r in first.mapInPandas(landmark, "features binary").collect()]
    if not found:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    landmarks = np.array(sorted(found, key=bytes))
    shared = documents.sparkSession.sparkContext.broadcast(landmarks)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), STRETCHES_AT_ONCE):
                part = batch[i : i + STRETCHES_AT_ONCE]
                products = features(part["text"]) @ shared.value.T
                yield pd.DataFrame({"order": part["order"].array, "lang": part["lang"].array, "products": list(products)})

    points = sample.mapInPandas(compare, "order long, lang string, products array<float>").toPandas().sort_values(["order", "lang"])
    return solve(landmarks, np.stack(points["products"]).astype(float), list(points["lang"]))


def identify(model: LanguageModel, text: Column | str = "text") -> Column:
    """A struct (lang_pred, score) for a text column.

    ``und`` with score 0 stands for a null text, one without letters, or a
    model without languages. Equal scores go to the first language by name.
    """

    @F.pandas_udf("lang_pred string, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model.score(texts)

    return scored(text)


def held_out(doc_id: Column | str) -> Column:
    """True for the fourth of documents that language models must not learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def with_known_language(documents: DataFrame, model: LanguageModel, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows whose text is in one of the model's languages, with their columns as they are."""
    found = documents.select(F.struct("*").alias("document"), identify(model).alias("found"))
    good = (F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least_score)
    return found.where(good).select("document.*")


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never saw the held-out ones."""
    documents = read_corpus(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = train(documents.where(~held_out("doc_id")))
    return documents.select("doc_id", held_out("doc_id").alias("held_out"), identify(model).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
