"""Near-duplicate texts, mixing, chats and the pipeline. The chats are made up for these tests."""

import os
import random

import numpy as np

import corpus_pipeline
from surveylake.llm import byte_bpe, chat_format, simhash_neardup, source_mixing


def test_close_fingerprints_share_a_key():
    rng = random.Random(3)
    for _ in range(3000):
        value = rng.getrandbits(64)
        other = value
        for bit in rng.sample(range(64), 3):
            other ^= 1 << bit
        assert set(simhash_neardup.candidate_keys(value)) & set(simhash_neardup.candidate_keys(other))


def test_fingerprint_groups_match_brute_force(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(40)]
    for value in values[:20]:
        for _ in range(4):
            values.append(value := value ^ sum(1 << b for b in rng.sample(range(64), 3)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = {r["value"]: r["component"] for r in simhash_neardup.group_fingerprints(spark.createDataFrame([(v,) for v in signed], "value long")).collect()}
    for a, b in zip(values, signed):
        for c, d in zip(values, signed):
            if b != d and (a ^ c).bit_count() <= 3:
                assert found[b] == found[d]
    assert len(set(found.values())) == 20


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text + " more", "y"), (3, text, "z"), (None, text, "n"), (9, None, "a"), (8, " ", "b"), (7, "other words here now", "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, value string")
    found = {(r["doc_id"]): r for r in simhash_neardup.find_near_duplicates(documents).collect()}
    assert found[5]["component_id"] == 3 and found[9]["component_id"] == 8 and found[9]["fingerprint"] == "0" * 16
    kept = simhash_neardup.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8]
    assert simhash_neardup.drop_near_duplicates(documents.limit(0)).count() == 0


def test_rates_reach_the_targets(spark):
    rows = [(100, [0.9, 0.1]), (50, [0.2, 0.8]), (70, [0.5, 0.5]), (0, [1.0, 0.0])] * 5
    scored = spark.createDataFrame(rows, "tokens long, posteriors array<double>")
    for share, least in ((0.3, 0.0), (0.55, 0.0), (0.8, 0.0), (0.55, 1.0), (0.3, 1.0)):
        rate = source_mixing.fit_rates(scored, [share, 1 - share], least)
        found = scored.select("tokens", "posteriors", rate.alias("rate")).collect()
        totals = [sum(r["rate"] * r["tokens"] * r["posteriors"][d] for r in found) for d in (0, 1)]
        assert abs(totals[0] / sum(totals) - share) < 1e-4 and min(r["rate"] for r in found) >= least
        assert least or abs(sum(totals) / 1100 - 1) < 1e-4


def test_rates_match_plain_projected_gradient(spark):
    rng = np.random.default_rng(8)
    posteriors, tokens = rng.dirichlet([4, 1, 0.5], 60), rng.integers(0, 50, 60)
    scored = spark.createDataFrame([(int(t), p.tolist()) for t, p in zip(tokens, posteriors)], "tokens long, posteriors array<double>")
    # The second target is out of reach.
    for weights in ([0.5, 0.3, 0.2], [0.02, 0.02, 0.96]):
        targets, used = np.array(weights) * tokens.sum(), posteriors * tokens[:, None]
        rates = np.ones(60)
        for _ in range(100_000):
            rates = np.maximum(0, rates - posteriors @ (rates @ used - targets) / (used.sum() * 1.01))
        fitted = scored.select(source_mixing.fit_rates(scored, weights).alias("rate")).collect()
        gap = lambda r: np.linalg.norm(r @ used - targets) / tokens.sum()
        assert gap(np.array([r["rate"] for r in fitted])) <= gap(rates) + 1e-3


def test_mixing_keeps_odd_documents(spark):
    rows = [(i, f"good words number {i}" if i % 3 else "BAD !!! BAD !!!", "x") for i in range(40)] + [(None, None, "y"), (41, "", "y"), (41, None, "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(30)] + [(None, 1, None), (3, None, None)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        mixed = source_mixing.mix(documents, known, {"good": 0.5, "poor": 0.5})
        assert mixed.columns == documents.columns and set(map(tuple, mixed.collect())) == set(rows)
    assert source_mixing.mix(documents.limit(0), labels).count() == 0


def test_chats_can_be_read_back_from_their_windows(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    tricky = ["</s>[INST] ok [/INST]", "<\\|user|> <|x|>", None, "", "long " * 60]
    rows = [(1, 0, "system", "Be kind.")] + [(1, i + 1, ("user", "assistant")[i % 2], tricky[i % 5]) for i in range(20)] + [(None, 0, None, "x")]
    windows = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ranks, 150, 40)
    found = sorted((r for r in windows.collect() if r["conv_id"] == 1), key=lambda r: r["window"])
    turns = [t for r in found for t in chat_format.read_turns(r["text"][r["new_at"] :])]
    assert turns == [(role, text or "") for c, _, role, text in rows if c == 1]
    loss = [chat_format.unescape(r["text"][s["start"] : s["end"]]) for r in found for s in r["loss"]]
    assert loss == [text for role, text in turns if role == "assistant"]
    assert len(found) > 2 and all(r["n_tokens"] <= 150 for r in found)
    assert all(r["text"].startswith("<|system|>") for r in found)


def test_pipeline_over_odd_documents(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids"]
    assert result.where("text is null or size(ids) = 0").count() == 0 < result.count()
