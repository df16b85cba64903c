"""Mixing a corpus to target weights when documents belong to domains only softly.

A classifier trained on a table of labelled documents gives every document the
posteriors of the domains. Projected gradient steps then find how often to
use each document, so that the expected tokens of every domain match a target.
All steps are DataFrame functions and MLlib models.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.work import bounded_sample, read_corpus, written

# Domains of the labels table with their target shares of all tokens.
DOMAIN_WEIGHTS = {"good": 0.8, "poor": 0.11, "toxic": 0.09}
TRAINING_DOCUMENTS = 6000
WORD_SLOTS = 1 << 13
# Largest gap between a domain's tokens and its target, as a share of all tokens.
TOLERANCE = 1e-7
# Weight of the rates' squared distance from one, which decides where targets leave a choice.
PULL = 1e-6


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Columns doc_id, domain from labels (doc_id, quality, toxic): toxic before poor before good.

    Of several labels of a document the worst counts. Rows without any label are left out.
    """
    domain = F.when(F.max("toxic") == 1, "toxic").when(F.min("quality") == 0, "poor").when(F.min("quality") == 1, "good")
    return labels.groupBy("doc_id").agg(domain.alias("domain")).where("domain is not null")


def with_features(documents: DataFrame) -> DataFrame:
    """Adds ``words`` and ``tokens`` (their number), and the shares of capitals, of symbols and of repeated words."""
    text = F.coalesce("text", F.lit(""))
    letters = F.greatest(F.length(text), F.lit(1))
    found = documents.withColumn("words", F.filter(F.split(text, r"\s+"), lambda w: w != ""))
    return found.withColumns(
        {
            "tokens": F.size("words").cast("long"),
            "capitals": F.length(F.regexp_replace(text, r"[^A-Z]+", "")) / letters,
            "symbols": F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")) / letters,
            "repeats": 1 - F.size(F.array_distinct("words")) / F.greatest(F.size("words"), F.lit(1)),
        }
    )


def train(documents: DataFrame, labels: DataFrame, domains: Sequence[str], rows: int = TRAINING_DOCUMENTS) -> PipelineModel | None:
    """Classifier of the ``domains`` from at most ``rows`` labelled documents, whose shares of the domains it learns.

    None if the labels name fewer than two of the domains.
    """
    index = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("int") - 1
    known = bounded_sample(labels.select("doc_id", index.alias("label")).where("label >= 0"), "doc_id", rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])
    hashing = HashingTF(inputCol="words", outputCol="hashed", numFeatures=WORD_SLOTS, binary=True)
    assembler = VectorAssembler(inputCols=["hashed", "capitals", "symbols", "repeats"], outputCol="features")
    sample = written(with_features(texts).select("label", "words", "capitals", "symbols", "repeats"))
    if sample.select("label").distinct().count() < 2:
        return None
    sample = assembler.transform(hashing.transform(sample)).select("label", "features").cache()
    logistic = LogisticRegression(regParam=0.01, maxIter=40, family="multinomial").fit(sample)
    sample.unpersist()
    return PipelineModel([hashing, assembler, logistic])


def with_posteriors(documents: DataFrame, model: PipelineModel | None, n_domains: int) -> DataFrame:
    """``documents`` in a struct ``document``, with ``tokens`` and the array ``posteriors``.

    Without a model all domains are equally likely.
    """
    found = with_features(documents.select(F.struct("*").alias("document"), "text"))
    if model is None:
        posteriors = F.array(*[F.lit(1.0 / n_domains)] * n_domains)
    else:
        found, posteriors = model.transform(found), vector_to_array("probability")
        missing = n_domains - model.stages[-1].numClasses
        posteriors = F.concat(posteriors, F.array(*[F.lit(0.0)] * missing).cast("array<double>"))
    return found.select("document", "tokens", posteriors.alias("posteriors"))


def fit_rates(scored: DataFrame, weights: Sequence[float], least_rate: float = 0.0) -> Column:
    """Expression of the rate of each row of ``scored`` (tokens, posteriors).

    The rates are at least ``least_rate`` and minimise the squared gaps between
    the domains' expected tokens and their targets, which have the shares
    ``weights`` of all tokens. Without a ``least_rate`` that is the number of tokens
    there are; with one, as many as the rates lead to, as documents can't make room for others then.

    The gradient for a document is the product of its posteriors and the gaps. All
    steps so far thus add up to one number for each domain, the
    ``direction``, and the rates are projected from there. Each step is scaled by the overlap of
    domains in the documents above the limit, and halved where it goes too far.
    The steps end when the rates fit, usually after fewer than ten. Only a few sums per domain reach the driver.
    """
    n = len(weights)
    shares = np.array(weights, float) / sum(weights)
    offsets = shares if least_rate > 0 else np.zeros(n)
    p = [F.get("posteriors", F.lit(d)) - float(offsets[d]) for d in range(n)]
    tokens, least = F.col("tokens"), float(least_rate)

    def moved_by(direction: np.ndarray) -> Column:
        return sum((p[d] * float(x) for d, x in enumerate(direction)), F.lit(0.0))

    def measure(direction: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Tokens by domain, overlap of the domains above the limit, and what the steps maximise."""
        by = moved_by(direction)
        rate, free = F.greatest(F.lit(least), 1 - by), F.when(1 - by >= least, tokens).otherwise(0)
        inside = F.least(by, F.lit(1 - least))
        value = tokens * (inside - inside * inside / 2 + least * (by - inside))
        pairs = (F.sum(free * p[i] * p[j]) for i in range(n) for j in range(n))
        row = scored.agg(*(F.sum(rate * tokens * p[i]) for i in range(n)), *pairs, F.sum(value)).first()
        values = np.array([x or 0.0 for x in row])
        return values[:n], values[n:-1].reshape(n, n), values[-1]

    total = scored.agg(F.sum("tokens")).first()[0] or 0
    targets, pull = (shares - offsets) * total, PULL * total
    direction = np.zeros(n)
    reached, overlap, value = measure(direction)
    while np.abs(gaps := reached - targets - pull * direction).max() > TOLERANCE * total:
        step = np.linalg.solve(overlap + pull * np.eye(n), gaps)
        goal = lambda value, at: value - targets @ at - pull / 2 * at @ at
        before, rise = goal(value, direction), 1e-4 * step @ gaps
        # Near the end, rounding hides how much a step gains.
        while goal((found := measure(direction + step))[2], direction + step) < before + rise - 1e-12 * abs(before):
            step, rise = step / 2, rise / 2
        if np.allclose(direction + step, direction, rtol=1e-12, atol=0):
            break
        direction, (reached, overlap, value) = direction + step, found
    return F.greatest(F.lit(least), 1 - moved_by(direction))


def mix(documents: DataFrame, labels: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``documents`` repeated so that the domains' expected tokens have the shares ``weights``.

    No document is lost: domains that are short of tokens are repeated. The
    fraction of a rate decides by the hash of the doc_id and text. All columns are kept.
    A null text counts as empty; texts without words have no tokens and stay too.
    """
    weights = weights or DOMAIN_WEIGHTS
    model = train(documents, labelled_domains(labels), list(weights))
    scored = written(with_posteriors(documents, model, len(weights)))
    rate = fit_rates(scored, list(weights.values()), least_rate=1.0)
    chance = F.pmod(F.xxhash64("document.doc_id", "document.text"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(rate + chance).cast("int")
    return scored.select("document", F.explode(F.array_repeat(F.lit(0), copies))).select("document.*")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens, domain posteriors and rate of every document for the default domain weights."""
    documents = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    labels = labelled_domains(read_corpus(spark, tables_dir, "labels", "doc_id", "quality", "toxic"))
    names = list(DOMAIN_WEIGHTS)
    scored = with_posteriors(documents, train(documents, labels, names), len(names))
    scored = written(scored.select("document.doc_id", "tokens", "posteriors"))
    rate = fit_rates(scored, list(DOMAIN_WEIGHTS.values()))
    posteriors = (F.get("posteriors", F.lit(i)).alias(f"p_{name}") for i, name in enumerate(names))
    return scored.select("doc_id", F.col("tokens").alias("n_tokens"), *posteriors, rate.alias("rate"))
