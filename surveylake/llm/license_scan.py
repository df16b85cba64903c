"""Licences named in texts, by ordered rules.

A rule is a regular expression over the text's words with a label, a keyword
that must occur, if only inside a word, for the rule to be tried, and a priority. Where detections
overlap, one that lies within another of higher priority, or within a longer one
of the same, is dropped. All steps are DataFrame functions.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.license_ids import SHORT_NAMES, identifier_labels, in_words
from surveylake.llm.license_texts import CLAUSES
from surveylake.llm.spans import by_range, exists_near, let, match_spans
from surveylake.llm.work import read_corpus

# Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_SCORE = 0.5

# Label, keyword (a part of every text that the pattern matches), and how texts write the licence's name (lower case, words between single spaces).
LICENSES = [
    ("agpl", "affero", r"(gnu )?affero general public licen[sc]e( (version|v) ?\d( 0)?)?"),
    ("agpl", "agpl", r"agpl( ?v?\d( 0)?)?( only| or later)?"),
    ("apache-1.1", " apache", r"apache (software )?licen[sc]e (version |v ?)?1 1"),
    ("apache-2.0", " apache", r"apache (software )?(licen[sc]e )?(version |v ?)?2( 0)?"),
    ("artistic", "artistic licen", r"(perl )?artistic licen[sc]e( \d( 0)?)?"),
    ("boost", "boost software", r"boost software licen[sc]e( (version )?1 0)?"),
    ("bsd-2-clause", "bsd", r"(simplified bsd|bsd 2 clause|2 clause bsd)( licen[sc]e)?"),
    ("bsd-2-clause", "freebsd", r"freebsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)( licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(original bsd|bsd 4 clause|4 clause bsd)( licen[sc]e)?"),
    ("bsd", "bsd", r"bsd (style )?licen[sc]e"),
    ("cc-by", "attribution", r"creative commons attribution( \d 0)?( international| unported)?( licen[sc]e)?"),
    ("cc-by-nc", "noncommercial", r"(creative commons )?attribution noncommercial( \d 0)?"),
    ("cc-by-nc", "cc by nc", r"cc by nc( \d 0)?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd( \d 0)?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa( \d 0)?"),
    ("cc-by-nd", "cc by nd", r"cc by nd( \d 0)?"),
    ("cc-by-sa", "cc by sa", r"cc by sa( \d 0)?"),
    ("cc-by-sa", "sharealike", r"(creative commons )?attribution sharealike( \d 0)?"),
    ("cc0", "cc0", r"cc0( 1 0)?( universal)?"),
    ("cddl", "cddl", r"cddl( ?(version |v ?)?1( [01])?)?"),
    ("cddl", "common development", r"common development and distribution licen[sc]e"),
    ("cecill", "cecill", r"cecill( [bc])?( (version |v ?)?\d( \d)?)?"),
    ("epl", "eclipse public", r"eclipse public licen[sc]e( (version |v ?)?\d 0)?"),
    ("eupl", "eupl", r"eupl( ?(version |v ?)?1( [0-2])?)?"),
    ("gfdl", "free documentation", r"(gnu )?free documentation licen[sc]e"),
    ("gpl-2.0", "general public", r"(gnu )?general public licen[sc]e (version |v ?)?2"),
    ("gpl-3.0", "general public", r"(gnu )?general public licen[sc]e (version |v ?)?3"),
    ("gpl", "gpl", r"(gnu )?gpl( ?v?\d( 0)?)?( only| or later)?"),
    ("isc", "isc licen", r"isc licen[sc]e"),
    ("lgpl", "lesser general", r"(gnu )?lesser general public licen[sc]e( (version |v ?)?\d( \d)?)?"),
    ("lgpl", "lgpl", r"lgpl( ?v?\d( \d)?)?( only| or later)?"),
    ("lgpl", "library general", r"(gnu )?library general public licen[sc]e"),
    ("mit", "mit licen", r"mit licen[sc]e"),
    ("mpl", "mozilla public", r"mozilla public licen[sc]e( (version |v ?)?\d [01])?"),
    ("mpl", " mpl", r"mpl( ?(version |v ?)?\d( \d)?)?"),
    ("ms-pl", "microsoft ", r"microsoft (public|reciprocal) licen[sc]e"),
    ("odbl", "database licen", r"open (data commons open )?database licen[sc]e"),
    ("ofl", "font licen", r"(sil )?open font licen[sc]e( 1 1)?"),
    ("openssl", "openssl licen", r"openssl licen[sc]e"),
    ("postgresql", "postgresql licen", r"postgresql licen[sc]e"),
    ("public-domain", "public domain", r"(the )?public domain"),
    ("python", "python", r"python (software foundation )?licen[sc]e( (version )?2)?"),
    ("python", "psf licen", r"psf licen[sc]e( (version )?2)?"),
    ("unlicense", "unlicense", r"(the )?unlicense"),
    ("w3c", " w3c", r"w3c (software (notice and )?)?licen[sc]e"),
    ("wtfpl", "wtfpl", r"wtfpl( ?v?2)?"),
    ("zlib", "zlib", r"zlib( libpng)? licen[sc]e"),
]
# How a text refers to a licence, with the certainty that it is placed under it; certainty ranks rules too.
REFERENCES = [
    (r"spdx licen[sc]e identifier {}", 1.0),
    (r"(licen[sc]ed|released|distributed|published|available|provided|free software) under (the |an? )?(terms (and conditions )?of (the |an? )?)?{}", 0.95),
    (r"(subject to|governed by|covered by) (the )?(terms (and conditions )?of (the )?)?{}", 0.9),
    (r"(see|read) (the )?{} for (more )?details", 0.85),
    (r"{}", 0.7),
]
# What stands before a short name, and the licences that may be listed between the two.
TAG = r"spdx licen[sc]e identifier "
TAG_LIST = r"[a-z0-9 ]{2,100} (or|and) "
UNDER = r"(licen[sc]ed|released|distributed|published) under ((the|an?|either|both) )?(terms of )?(the )?"
UNDER_LIST = r"(apache|artistic|boost|bsd|epl|isc|mit|mpl|[al]?gpl|zlib)[a-z0-9 ]{0,60} (or|and) (the )?"


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    certainty: float
    # A second part of every match, looked for only in texts with the keyword.
    name: str = ""


def short_name_rules() -> list[Rule]:
    """SPDX identifiers after their tag, and unmistakable short names after "licensed under" or the like.

    Of several licences listed there, each is found; only the first one's span includes the words before it.
    """
    rules = []

    def add(label: str, name: str, rest: str, keyword: str, before: str, others: str, certainty: float) -> None:
        pattern = f"({before}{name}|{name}(?<= {before}{others}{name})){rest}"
        rules.append(Rule(label, keyword, pattern, certainty, f" {name}"))

    for identifier, label in identifier_labels().items():
        name = in_words(identifier)
        add(label, name, "", "spdx licen", TAG, TAG_LIST, 1.0)
        if any(c.isdigit() for c in name):
            add(label, name, "", " under ", UNDER, UNDER_LIST, 0.95)
    for label, name, rest in SHORT_NAMES:
        add(label, name, rest, " under ", UNDER, UNDER_LIST, 0.95)
    return rules


def default_rules() -> list[Rule]:
    """Every way to refer to each licence, short names, and the clauses of licence texts, by falling certainty."""
    rules = [Rule(label, key, how.format(name), sure) for label, key, name in LICENSES for how, sure in REFERENCES]
    return sorted(rules + short_name_rules() + [Rule(*w) for w in CLAUSES], key=lambda r: -r.certainty)


def _count_words(words: Column) -> Column:
    """Words of a normal form, in which each one has a space before it."""
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))


def find_licenses(documents: DataFrame, rules: list[Rule] | None = None, text: str = "text") -> DataFrame:
    """``documents`` in a struct ``document``, with their words, phrases and licences.

    ``words`` is the text in lower case with a space before each word and nothing
    else between; ``phrases`` are the places of the fixed phrases and
    ``detections`` those of the rules that no other covers, as structs (start,
    end, label, certainty) counted in words. A null text has no words.
    """
    rules = default_rules() if rules is None else rules
    whole = F.coalesce(F.col(f"document.{text}"), F.lit(""))
    plain = F.trim(F.lower(F.regexp_replace(whole, SEPARATORS, " ")))
    found = documents.select(F.struct("*").alias("document"))
    found = found.withColumn("words", F.when(plain != "", F.concat(F.lit(" "), plain)).otherwise(""))

    def places(pattern: Column, label: Column, certainty: Column) -> Column:
        spans = match_spans(F.col("words"), pattern, _count_words)
        return F.transform(spans, lambda s: F.struct(s["start"], s["end"], label.alias("label"), certainty.alias("certainty")))

    none = F.array().cast("array<struct<start:int,end:int,label:string,certainty:double>>")
    fixed = [
        F.when(F.contains("words", F.lit(phrase)), places(F.lit(f" {phrase}(?= |\\z)"), F.lit(label), F.lit(PHRASE_SCORE))).otherwise(none)
        for phrase, label in PHRASES.items()
    ]
    keys = sorted({r.keyword for r in rules})
    listed = json.dumps([asdict(r) | {"pattern": f" {r.pattern}(?= |\\z)"} for r in rules])
    table = F.from_json(F.lit(listed), "array<struct<label:string,keyword:string,pattern:string,certainty:double,name:string>>")
    present = F.filter(F.array(*map(F.lit, keys)), lambda k: F.contains(F.col("words"), k))
    found = found.withColumns({"phrases": F.concat(*fixed), "keywords": present})
    tried = F.filter(table, lambda r: F.array_contains("keywords", r["keyword"]) & F.contains(F.col("words"), r["name"]))
    matches = F.flatten(F.transform(tried, lambda r: places(r["pattern"], r["label"], r["certainty"])))
    found = found.withColumn("matches", F.when(F.size("keywords") > 0, F.array_sort(matches)).otherwise(none))

    def above(o: Column, m: Column) -> Column:
        """Whether a match lies around another one and outranks it."""
        longer = o["end"] - o["start"] > m["end"] - m["start"]
        outranks = (o["certainty"] > m["certainty"]) | ((o["certainty"] == m["certainty"]) & longer)
        return (o["start"] <= m["start"]) & (m["end"] <= o["end"]) & outranks

    uncovered = lambda ranges: F.filter("matches", lambda m, i: ~exists_near(ranges, m, lambda o: above(o, m)) & first(m, i))
    # Sorted, equal matches of several rules stand together.
    first = lambda m, i: (i == 0) | (m != F.get("matches", i - 1))
    return found.withColumn("detections", let(by_range(F.col("matches")), uncovered)).drop("matches", "keywords")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and licences of every document, with the certainty of the surest one."""
    found = find_licenses(read_corpus(spark, tables_dir, "documents", "doc_id", "text"))
    labels = lambda spans: F.transform(spans, lambda s: s["label"])
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    starts = F.transform("phrases", lambda s: s["start"])
    return found.select(
        "document.doc_id",
        _count_words(F.col("words")).cast("long").alias("n_words"),
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        listed(labels("phrases")).alias("base_labels"),
        listed(F.concat(labels("phrases"), labels("detections"))).alias("labels"),
        F.coalesce(F.array_max(F.transform(F.concat("phrases", "detections"), lambda s: s["certainty"])), F.lit(0.0)).alias("score"),
    )
