"""Bounded samples and positions in groups."""

from surveylake.llm.work import bounded_sample, with_positions


def test_strata_take_turns(spark):
    rows = [(i, "large") for i in range(5000)] + [(i, "small") for i in range(5000, 5003)] + [(None, "small"), (7, "large")]
    df = spark.createDataFrame(rows, "id long, kind string")
    found = bounded_sample(df, "id", 20, stratum="kind").collect()
    assert sum(r["kind"] == "small" for r in found) == 3 and len({r["id"] for r in found}) == len(found) == 20
    by_hash = [r["id"] for r in df.where("kind = 'large'").distinct().orderBy(df["id"].isNull()).selectExpr("id", "xxhash64(id) h").orderBy("h").limit(17).collect()]
    assert {r["id"] for r in found if r["kind"] == "large"} == set(by_hash)


def test_positions_count_through_all_tasks(spark):
    df = spark.range(3000).selectExpr("id % 7 % 3 as kind", "pmod(hash(id), 500) as x", "id").repartition(9)
    want, counts = {}, {}
    for r in sorted(df.collect(), key=lambda r: (r["kind"], r["x"], r["id"])):
        want[r["id"]] = counts.get(r["kind"], 0)
        counts[r["kind"]] = want[r["id"]] + 1
    found = with_positions(df, "kind", "x", "id").collect()
    assert {r["id"]: r["position"] for r in found} == want and all(r["size"] == counts[r["kind"]] for r in found)
