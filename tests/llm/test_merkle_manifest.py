"""Manifests and proofs against a plain hash tree."""

import hashlib

import pytest

from surveylake.llm.merkle_manifest import derive, digest_of, fold, missing_nodes, prove, siblings

SCHEMA = "doc_id long, group string, leaf string, found string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_path(levels: list[list[str]], at: int) -> list[tuple[str, bool]]:
    """Siblings with whether they stand to the left; an empty text for none."""
    path = []
    for nodes in levels[:-1]:
        path.append((nodes[at ^ 1] if at ^ 1 < len(nodes) else "", at % 2 == 1))
        at >>= 1
    return path


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 11, 16, 21])
def test_fetched_nodes_are_needed_and_enough(size):
    levels = plain_tree([sha(str(i)) for i in range(size)])
    for known in ([0], [size - 1], [0, size // 2], list(range(size // 3, size // 2 + 1)), list(range(size))):
        wanted = list(missing_nodes(known, 0, size))
        fetched = {(level, at): levels[level][at] for level, at in wanted}
        found = derive({at: levels[0][at] for at in known}, size, fetched)
        assert found[-1] == {0: levels[-1][0]}
        for at in known:
            assert [s or "" for s in siblings(found, at)] == [s for s, _ in plain_path(levels, at)]
            assert fold(levels[0][at], at, siblings(found, at)) == levels[-1][0]
        # No fetched node follows from the others.
        for left_out in wanted:
            assert 0 not in derive({at: levels[0][at] for at in known}, size, {k: v for k, v in fetched.items() if k != left_out})[-1]


@pytest.mark.parametrize("run_levels", [1, 2, 12])
def test_proofs_match_a_plain_tree(spark, run_levels):
    sizes = {None: 1, "": 3, "de": 13, "en": 22, "é": 4, "z": 2}
    rows = [(i * 7 % 50 - 3, group, sha(f"{group}{i}"), sha("changed") if i % 3 == 0 else None) for group, n in sizes.items() for i in range(n)]
    rows += [(None, "de", sha("no id"), None), (5, "de", sha("repeated id"), sha("x"))]
    order = lambda r: (r[0] is not None, r[0] or 0, r[2])
    groups = [sorted((r for r in rows if r[1] == g), key=order) for g in sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))]
    trees = [plain_tree([r[2] for r in group]) for group in groups]
    top = plain_tree([tree[-1][0] for tree in trees])
    want = {}
    for place, (group, tree) in enumerate(zip(groups, trees)):
        for at, (doc_id, _, leaf, changed) in enumerate(group):
            path = plain_path(tree, at) + plain_path(top, place)
            folded = changed or leaf
            for sibling, left in path:
                folded = sha(sibling + folded if left else folded + sibling)
            want[leaf] = (doc_id, leaf, tree[-1][0], top[-1][0], [s for s, _ in path if s], folded)
    found = {r["leaf"]: tuple(r) for r in prove(spark.createDataFrame(rows, SCHEMA).repartition(5), run_levels).collect()}
    assert found == want and len(want) == len(rows)
    assert all((r[5] == r[3]) == (next(x[3] for x in rows if x[2] == leaf) is None) for leaf, r in found.items())


def test_no_documents_and_a_single_one(spark):
    assert prove(spark.createDataFrame([], SCHEMA)).count() == 0
    leaf = sha("only")
    assert [tuple(r) for r in prove(spark.createDataFrame([(1, None, leaf, None)], SCHEMA)).collect()] == [(1, leaf, leaf, leaf, [], leaf)]


def test_digest_frames_every_field(spark):
    documents = spark.createDataFrame([(1, "é", None), (None, "", 12)], "doc_id long, text string, n long")
    found = [r[0] for r in documents.select(digest_of(*(documents[c] for c in documents.columns))).collect()]
    assert found == [sha("1:12:é-"), sha("-0:2:12")]
