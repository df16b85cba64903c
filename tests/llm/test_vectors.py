import numpy as np

from surveylake.llm import topk_search, vector_neardup
from surveylake.llm.topk_search import top_scores
from surveylake.llm.vector_neardup import find_near_duplicates

SCHEMA = "vec_id long, embedding array<float>"


def test_top_scores_match_brute_force_with_ties_and_repeated_ids(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4)]) for i in range(120)] + [(0, [1.0, 2.0, 0.0, 1.0]), (7, [2.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = sorted(map(tuple, top_scores(vectors, vectors.where("id % 50 = 0"), 5).collect()))
    full = np.array([v + [0.0] * (4 - len(v)) for _, v in rows])
    want = []
    for q, (query_id, _) in enumerate(rows):
        if query_id % 50 == 0:
            others = sorted((-int(full[i] @ full[q]), rows[i][0]) for i in range(len(rows)) if i != q)
            want += [(query_id, n + 1, vec_id, -score) for n, (score, vec_id) in enumerate(others[:5])]
    assert found == sorted(want)


def test_top_scores_of_huge_components_and_few_rows(spark):
    vectors = spark.createDataFrame([(0, [2.0**40]), (1, [2.0**40]), (2, [-1.0])], "id long, vector array<double>")
    found = top_scores(vectors, vectors.where("id = 0"), 5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**40))]
    assert top_scores(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_copies_of_the_queries_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 20)
    matrix = np.random.default_rng(3).integers(-3, 4, (600, 2000)).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "id long, vector array<double>").cache()
    # All 120 queries take 2 MB; with a copy for each of 30 blocks they are far beyond this limit.
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        found = {(r["query_id"], r["rank"]): r["score"] for r in top_scores(vectors, vectors.where("id % 5 = 0"), 2).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    assert found == {(i, n): int(s) for i in range(0, 600, 5) for n, s in enumerate(np.sort(scores[i])[:-3:-1], 1)}


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 5))
    points = [(i + 1, (centres[i % 6] + rng.normal(size=5) * 0.3).astype(np.float32)) for i in range(90)]
    rows = [(i, v.tolist()) for i, v in points] + [(200, points[0][1].tolist())] * 3
    odd = [(300, None), (301, [0.0] * 5), (302, [float("nan")] + [1.0] * 4), (303, [None] + [1.0] * 4)]
    found = find_near_duplicates(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    unit = np.array([v for _, v in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links, ids = unit @ unit.T >= 0.9, np.array([i for i, _ in rows])
    least = ids.copy()
    for _ in rows:
        least = np.array([least[row].min() for row in links])
    want = [(int(i), int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, links.sum(axis=1), least)]
    assert sorted(map(tuple, found)) == sorted(want + [(i, 0, i, True) for i, _ in odd])
    assert find_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_longest_vector_outside_the_sample(spark, monkeypatch):
    monkeypatch.setattr(vector_neardup, "AXES_SAMPLE", 2)
    vectors = [(i, [1.0, float(i)]) for i in range(0, 4000, 100)] + [(5000, [0.0, 0.0, 1.0]), (5001, [0.0, 0.0, 1.0, 0.1])]
    found = vector_neardup.find_near_duplicates(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: r["component_id"] for r in found.collect() if r["vec_id"] >= 5000} == {5000: 5000, 5001: 5000}
