"""Token counts under a unigram vocabulary, without building the tokens.

A word's tokens are the pieces of the vocabulary with the highest total
log-probability, which is learned from how often each piece occurs in the corpus. Words are sorted, which walks their trie depth first: the scores
of a prefix are computed once and shared by all words that begin with it, and a
word's count is stored at its end.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.work import read_corpus

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
BYTE_SCORE = -15.0
# Words that a worker remembers between texts, and characters up to which words are remembered and share prefixes.
REMEMBERED_WORDS = 500_000
SHARED_CHARACTERS = 64


@lru_cache(maxsize=2)
def _model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def count_pieces(texts: DataFrame, content: bytes) -> DataFrame:
    """How often each piece (``piece_id``, ``n``) of a SentencePiece model occurs in the column ``text``."""
    shared = texts.sparkSession.sparkContext.broadcast(content)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(shared.value)
        total = np.zeros(model.get_piece_size(), dtype=np.int64)
        for batch in batches:
            for text in batch["text"].dropna():
                total += np.bincount(model.encode(text, num_threads=1), minlength=len(total))
        found = np.flatnonzero(total)
        yield pd.DataFrame({"piece_id": found, "n": total[found]})

    counts = texts.select("text").mapInPandas(counted, "piece_id long, n long")
    return counts.groupBy("piece_id").agg(F.sum("n").alias("n"))


def learn_vocabulary(texts: DataFrame, path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with their log-probabilities in all texts.

    Every piece counts once more than it occurs, so that unseen ones keep a small
    probability. The counts collected are as many as the model has pieces.
    """
    with open(path, "rb") as file:
        content = file.read()
    model = _model(content)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    counts = {r["piece_id"]: r["n"] for r in count_pieces(texts, content).collect()}
    total = math.log(sum(counts.get(i, 0) + 1 for i in ids))
    return {model.id_to_piece(i): math.log(counts.get(i, 0) + 1) - total for i in ids}


class TokenCounter:
    def __init__(self, scores: dict[str, float]):
        self.root: dict = {}
        for piece, score in scores.items():
            node = self.root
            for character in piece:
                node = node.setdefault(character, {})
            node[None] = score
        self.known: dict[str, int] = {}

    def _extend(self, state: tuple, character: str) -> tuple:
        """Best score, its token count, and the pieces begun, after one more character.

        A character that ends no piece counts as one token per UTF-8 byte. Of
        equal scores the fewer tokens win.
        """
        score, count, begun = state
        best, alive = None, []
        for node, before, n in (*begun, (self.root, score, count)):
            node = node.get(character)
            if node is not None:
                alive.append((node, before, n))
                if None in node:
                    reached = (before + node[None], -n - 1)
                    best = reached if best is None else max(best, reached)
        if best is None:
            n = len(character.encode("utf-8", "replace"))
            best = (score + n * BYTE_SCORE, -count - n)
        return best[0], -best[1], alive

    def _learn(self, words: Iterable[str]) -> dict[str, int]:
        """Token counts of different words."""
        found, last, states = {}, "", [self._extend((0.0, 0, []), WORD_START)]
        for word in sorted(words):
            shared = min(len(commonprefix((last, word))), len(states) - 1)
            del states[shared + 1 :]
            state = states[-1]
            for character in word[shared:]:
                state = self._extend(state, character)
                if len(states) <= SHARED_CHARACTERS:
                    states.append(state)
            found[word], last = state[1], word
        return found

    def count(self, text: str) -> tuple[int, int]:
        """Words (between white space) and tokens of a text."""
        words = text.split()
        known = self.known
        if new := {w for w in words if w not in known}:
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = set(words)
            counts = self._learn(new)
            known.update(counts)
        total = sum(map(known.__getitem__, words))
        for word in new:
            if len(word) > SHARED_CHARACTERS:
                del known[word]
        return len(words), total


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> TokenCounter:
    return TokenCounter(dict(pieces))


def count_tokens(spark: SparkSession, vocabulary: dict[str, float], text: Column | str = "text") -> Column:
    """A struct (n_words, n_tokens) for a text column; a null or blank text has none of either."""
    shared = spark.sparkContext.broadcast(tuple(vocabulary.items()))

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(shared.value)
        for texts in batches:
            yield pd.DataFrame([counter.count(t or "") for t in texts], columns=["n_words", "n_tokens"])

    return counted(text)


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and tokens of every document, under piece probabilities learned from all of them."""
    documents = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    vocabulary = learn_vocabulary(documents, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return documents.select("doc_id", count_tokens(spark, vocabulary).alias("found")).select("doc_id", "found.*")
