"""Texts with very long strings or very many matches. All keys are made up for these tests."""

import random
import re
import time

from surveylake.llm import license_scan, secret_scan
from surveylake.llm.spans import match_spans

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


def test_secrets_of_long_texts(spark, data_root):
    rng = random.Random(9)
    drawn = "".join(rng.choices(ALPHABET, k=1_000_000))
    texts = [f"see {drawn} here", "é token=abcdefgh " * 100_000, f"password={drawn[:40]} {drawn[100:150]} x " * 5000]
    prose = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    ratios = secret_scan.train_ratios(secret_scan.labelled_strings(prose))
    documents = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id int, text string, n_chars long").repartition(3).cache()
    documents.count()
    begun = time.monotonic()
    found = {r["document"]["doc_id"]: r for r in secret_scan.find_secrets(documents, ratios).collect()}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(documents, ratios).collect()}
    assert time.monotonic() - begun < 60
    assert [(s["start"], s["end"]) for s in found[0]["random"]] == [(4, 1_000_004)]
    for i in (1, 2):
        assert [(s["start"], s["end"]) for s in found[i]["assign"]] == [m.span() for m in re.finditer(r"(token|password)=\w+", texts[i])]
    assert len(found[2]["random"]) == 5000 and not found[1]["random"]
    assert clean == {0: "see [secret] here", 1: "é [secret] " * 100_000, 2: "[secret] [secret] x " * 5000}


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(10)
    words = ["all", "rights", "reserved", "cc", "by", "BY", "general", "public", "license", "lgpl", "x\x85", " ", "reserved\x85", "reserved ", "é"]
    gaps = [" ", "  ", "-", "\n", "_.", "\x00"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(30))).strip(rng.choice([" ", ""])) for _ in range(300)]
    texts += ["all rights reserved\x85", "all rights reserved ", "all rights reserved", "all rights reserved\n"]
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    for row in found:
        text = row["document"]["text"]
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        want = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(split)) if split[i:][: len(phrase.split())] == phrase.split()]
        assert sorted((s["start"], s["label"]) for s in row["phrases"]) == sorted(want), text


def test_licenses_of_a_text_with_many(spark):
    documents = spark.createDataFrame([("under the MIT License, ISC license " * 20_000,)], "text string")
    begun = time.monotonic()
    found = license_scan.find_licenses(documents).first()["detections"]
    assert time.monotonic() - begun < 60
    assert len(found) == 40_000 and {s["label"] for s in found} == {"mit", "isc"}


def test_spans_of_many_matches(spark):
    for n in (0, 1, 255, 256, 257, 1000):
        text = "é-aab" * n + "z"
        found = spark.createDataFrame([(text,)], "text string").select(match_spans("text", "a+|z")).first()[0]
        assert [(s["start"], s["end"], s["found"]) for s in found] == [(*m.span(), m[0]) for m in re.finditer("a+|z", text)]
