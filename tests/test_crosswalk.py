"""Renumbered codes against every possible pairing, and Silver with the latest codes."""

import itertools
import random
from fractions import Fraction

from surveylake.operators import crosswalk
from surveylake.plans import dictionary
from surveylake.sources.layers import read_layer

BOOK = "year INT, variable STRING, code INT, label STRING"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def best_pairing(old: dict[int, str], new: dict[int, str]) -> dict[int, int | None]:
    """Every way to pair the codes, judged by summed similarity and then by the list of codes."""
    found, free = {}, dict(new)
    for code in sorted(old):
        same = sorted(c for c, label in free.items() if label == old[code])
        if same:
            found[code] = same[0]
            del free[same[0]]
    rest = sorted(set(old) - set(found))
    choices = [*sorted(free), *[None] * len(rest)]
    best = None
    for chosen in set(itertools.permutations(choices, len(rest))):
        total, allowed = Fraction(0), True
        for code, partner in zip(rest, chosen):
            if partner is not None:
                longer = max(len(old[code]), len(free[partner]))
                similarity = 1 - Fraction(edits(old[code], free[partner]), longer)
                total, allowed = total + similarity, allowed and similarity >= Fraction(1, 2)
        key = (-total, [float("inf") if c is None else c for c in chosen])
        if allowed and (best is None or key < best[0]):
            best = (key, chosen)
    return found | dict(zip(rest, best[1]))


def test_pairs_equal_the_best_of_all_pairings(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for v in range(40):
        old, new = ({c: "".join(rng.choices("aéb", k=rng.randint(1, 4))) for c in range(1, rng.randint(2, 5))} for _ in range(2))
        rows += [(year, f"v{v}", c, label) for year, codes in ((2023, old), (2024, new)) for c, label in codes.items()]
        expected |= {(f"v{v}", c): partner for c, partner in best_pairing(old, new).items()}
    found = crosswalk.latest_codes(spark.createDataFrame(rows, BOOK)).collect()
    assert {(r.variable, r.code): r.latest_code for r in found} == expected
    assert all((r.similarity is None) == (r.latest_code is None) for r in found)


def test_swapped_codes_get_their_new_numbers(spark):
    book = [(2023, "x", 1, "Employee"), (2023, "x", 2, "Employer"), (2023, "x", 3, "Trainee"), (2023, "x", 4, "Own account"),
            (2025, "x", 2, " EMPLOYEE"), (2025, "x", 1, "employer"), (2025, "x", 7, "Own-account")]
    pairs = crosswalk.latest_codes(spark.createDataFrame(book, BOOK))
    records = spark.createDataFrame(
        [(2023, 1), (2023, 2), (2023, 3), (2023, 4), (2023, 9), (2023, None), (2024, 3), (2025, 1), (None, 1)], "file_year INT, x INT"
    )
    rows = [tuple(r) for r in crosswalk.with_latest_codes(records, pairs, ["x"]).collect()]
    assert sorted(rows, key=str) == sorted(
        [(2023, 2), (2023, 1), (2023, None), (2023, 7), (2023, None), (2023, None), (2024, 3), (2025, 1), (None, 1)], key=str
    )


def test_silver_keeps_all_records(spark, data_root, lake):
    tables = f"{data_root}/odd"
    rows = dictionary.harmonize_renumbered_codes(spark, tables, lake).collect()
    assert rows and len({(r.variable, r.ano, r.code) for r in rows}) == len(rows)
    silver = dictionary.SurveyTables(spark, tables).silver()
    assert read_layer(spark, f"{lake}/{dictionary.HARMONIZED_SILVER}").count() == silver.count()
    sex = {r.code: r.records for r in rows if r.variable == "V2007" and r.ano == 2023}
    counted = {r.V2007: r["count"] for r in silver.where("file_year = 2023").groupBy("V2007").count().collect()}
    assert sex == {code: counted.get(code, 0) for code in sex}
