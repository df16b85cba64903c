"""Secrets in texts: fixed rules, and strings that look random.

The rules find assigned passwords and tokens, access keys and long hexadecimal
strings. Other secrets are long strings whose characters follow each other as in
random strings rather than in words and identifiers: two Markov models of
characters, one for each kind, are compared by their log-likelihood ratio. All
steps are DataFrame functions.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.spans import by_range, chunks, exists_near, let, match_spans, running
from surveylake.llm.work import bounded_sample, read_corpus

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs of a kind's characters that are too short are no match; they can't hide a longer one.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
LEAST_VALUE = 6
KINDS = ["assign", "access", "hex", "random"]

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
# Whole words, identifiers, paths, numbers and separator lines in the candidates' characters; random strings have letters by themselves.
ORDINARY = r"(?<![A-Za-z0-9+/_=-])(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[+/_=-]++)++(?![A-Za-z0-9+/_=-])"
# What joins words to identifiers and paths; a # stands for a digit. Words without a joint are capitalized, as in camel case.
JOINTS = ["/", "_", "-", "/####/##/##/", "=", "-###-", "+", "_##/", "", "", "", ""]
SEPARATOR_LINES = [c * 40 for c in ["=", "-", "_", "+", "/", "=-", "+-", "+=", "_-", "-/"]]
# The candidates' characters lie between these codes.
FIRST_CODE, CODES = ord("+"), ord("z") - ord("+") + 1
# Mean log-likelihood ratio of a pair of characters from which a string counts as random.
LEAST_RATIO = 1.0
# Occurrences for which the overall frequency of a character counts beside those after a given one.
PRIOR = 20
TRAINING_DOCUMENTS = 1000
RANDOM_STRINGS = 3000
MARK = "[secret]"


def _joined_words(words: Column) -> Column:
    """A long path of the words, with all joints in turn and digits that depend on the words."""

    def add_joint(word: Column, i: Column) -> Column:
        digits = F.reverse(F.xxhash64(word, i).cast("string"))
        forms = []
        for joint in JOINTS:
            parts = [F.substring(digits, at, 1) if c == "#" else F.lit(c) for at, c in enumerate(joint, 1)]
            forms.append(F.concat(word if joint else F.initcap(word), *parts))
        return F.get(F.array(*forms), i % len(JOINTS))

    return F.array_join(F.transform(words, add_joint), "")


def labelled_strings(documents: DataFrame, rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Columns value, random: strings drawn from digests, and ordinary ones from at most ``rows`` documents.

    Ordinary are the documents' words, identifiers, paths and numbers outside the fixed rules' matches.
    As a corpus may have few but words, paths made of its words and separator lines are added.
    """
    digest = F.unhex(F.sha2(F.col("id").cast("string").cast("binary"), 256))
    drawn = documents.sparkSession.range(RANDOM_STRINGS).select(
        F.when(F.col("id") % 3 == 0, F.lower(F.hex(digest))).otherwise(F.base64(digest)).alias("value"), F.lit(True).alias("random")
    )
    sample = bounded_sample(documents.select("doc_id", "text"), "doc_id", rows)
    rest = F.regexp_replace("text", f"{ASSIGNMENT}|{ACCESS_KEY}|{HEX_STRING}", " ")
    found = sample.select(F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0)).alias("found"))
    words = F.filter("found", lambda w: F.rlike(w, F.lit("^[A-Za-z]{3,}$")))
    lines = F.array(*map(F.lit, SEPARATOR_LINES))
    ordinary = found.select(F.explode(F.concat("found", F.array(_joined_words(words)), lines)).alias("value"), F.lit(False))
    return drawn.union(ordinary)


def train_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, random against ordinary, from labelled strings.

    ``strings`` has the columns value and random; rows with a null don't count.
    Where a character is rare, the next one is expected as it occurs after any other.
    A few words are too little to learn from: random strings then go unnoticed.
    """
    strings = strings.where("length(value) > 1 and random is not null")
    places = F.sequence(F.lit(1), F.length("value") - 1)
    pair = F.explode(F.transform(places, lambda i: F.substring(F.col("value"), i, F.lit(2))))
    counts: dict[bool, dict[tuple[int, int], int]] = {True: defaultdict(int), False: defaultdict(int)}
    allowed = F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")
    for row in strings.select("random", pair.alias("pair")).where(allowed).groupBy("random", "pair").count().collect():
        counts[row["random"]][ord(row["pair"][0]) - FIRST_CODE, ord(row["pair"][1]) - FIRST_CODE] += row["count"]

    codes = range(CODES)
    before = {k: [sum(c[a, b] for b in codes) for a in codes] for k, c in counts.items()}
    after = {k: [sum(c[a, b] for a in codes) + 0.5 for b in codes] for k, c in counts.items()}

    def log_likelihood(random: bool, a: int, b: int) -> float:
        usual = after[random][b] / sum(after[random])
        return math.log((counts[random][a, b] + PRIOR * usual) / (before[random][a] + PRIOR))

    return [log_likelihood(True, a, b) - log_likelihood(False, a, b) for a in codes for b in codes]


def mean_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of the pairs of characters in a candidate string."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    n = F.length(value)

    def total(codes: Column) -> Column:
        pairs = F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: F.get(table, a * CODES + b))
        return F.aggregate(pairs, F.lit(0.0), lambda sum_, ratio: sum_ + ratio)

    return let(F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST_CODE), total) / (n - 1)


def base_spans(text: Column) -> dict[str, Column]:
    """Matches of the fixed rules by kind, as ``match_spans`` gives them."""
    value = lambda s: F.regexp_extract(s["found"], ASSIGNMENT, 2)
    return {
        "assign": F.filter(match_spans(text, ASSIGNMENT), lambda s: F.length(value(s)) >= LEAST_VALUE),
        "access": match_spans(text, ACCESS_KEY),
        "hex": match_spans(text, HEX_STRING),
    }


def _ordered(*groups: tuple[str, Column]) -> Column:
    """Spans of several kinds as structs (start, kind, end), by start and then kind."""

    def tagged(kind: str, spans: Column) -> Column:
        number = F.lit(KINDS.index(kind)).alias("kind")
        # The function has one argument only: a second one would get each span's place in the array.
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number, s["end"].alias("end")))

    return F.array_sort(F.concat(*(tagged(kind, spans) for kind, spans in groups)))


def _joined(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``documents`` in a struct ``document``, with arrays ``assign``, ``access``, ``hex`` and ``random``.

    A null text counts as empty and has no spans. A random string that
    overlaps a span of the fixed rules isn't reported again.
    """
    found = documents.select(F.struct("*").alias("document"))
    whole = F.coalesce(F.col(f"document.{text}"), F.lit(""))
    found = found.withColumns(base_spans(whole) | {"candidates": match_spans(whole, CANDIDATE)})

    def unknown(fixed: Column) -> Column:
        overlaps = lambda s: exists_near(fixed, s, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
        return F.filter("candidates", lambda s: (mean_ratio(s["found"], ratios) >= LEAST_RATIO) & ~overlaps(s))

    random = let(by_range(F.concat("assign", "access", "hex")), unknown)
    return found.withColumn("random", random).drop("candidates")


def redact(documents: DataFrame, ratios: list[float], mark: str = MARK) -> DataFrame:
    """``documents`` (with text and n_chars) where ``mark`` replaces every secret.

    Spans that overlap are replaced together. Texts without a secret, null ones
    included, and all other columns stay as they are.
    """
    found = find_secrets(documents, ratios)
    spans = _ordered(*((k, F.col(k)) for k in KINDS))
    text = F.col("document.text")

    def pieces(part: Column, at: Column) -> Column:
        """The text between a chunk's spans, from where those before it end."""
        end = F.greatest(at, F.array_max(F.transform(part, lambda s: s["end"])))

        def cut(stretch: Column) -> Column:
            def add(state: Column, span: Column) -> Column:
                gap = F.substring(stretch, state["at"] - at + 1, span["start"] - state["at"])
                parts = F.when(span["start"] >= state["at"], F.array_append(state["parts"], gap)).otherwise(state["parts"])
                return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

            start = F.struct(at.alias("at"), F.array().cast("array<string>").alias("parts"))
            return F.aggregate(part, start, add, lambda state: state["parts"])

        return let(F.substring(text, at + 1, end - at), cut)

    def without(parts: Column) -> Column:
        ends = F.transform(parts, lambda part: F.array_max(F.transform(part, lambda s: s["end"])))
        rest = F.substring(text, F.array_max(ends) + 1, F.length(text))
        return F.array_join(F.array_append(F.flatten(F.zip_with(parts, running(ends, F.greatest), pieces)), rest), mark)

    clean = F.when(F.size("spans") > 0, let(let(F.col("spans"), chunks), without)).otherwise(text)
    found = found.select("document", spans.alias("spans")).withColumn("clean", clean)
    changed = {"text": F.col("clean"), "n_chars": F.when(F.size("spans") > 0, F.length("clean").cast("long")).otherwise(F.col("document.n_chars"))}
    return found.select(*(changed.get(c, F.col("document")[c]).alias(c) for c in documents.columns))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and positions by rule, and all positions with those of random strings."""
    documents = read_corpus(spark, tables_dir, "documents", "doc_id", "text")
    found = find_secrets(documents, train_ratios(labelled_strings(documents)))
    fixed = [(k, F.col(k)) for k in KINDS[:3]]
    return found.select(
        "document.doc_id",
        *(F.size(spans).cast("long").alias(f"n_{kind}") for kind, spans in fixed),
        F.sha2(_joined(_ordered(*fixed)).cast("binary"), 256).alias("base_sha256"),
        _joined(_ordered(*fixed, ("random", F.col("random")))).alias("spans"),
    )
