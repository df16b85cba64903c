"""A Merkle manifest of a corpus, with a proof for every document.

Each group of documents (a language, say) has a binary hash tree over its
documents' digests, and one more tree stands on the groups' roots. A digest is a
lower-case hexadecimal SHA-256, and a node's is that of its children's texts, one
after the other; the last node of a level may be an only child.

Trees are cut into runs of ``2 ** RUN_LEVELS`` leaves. A task that proves a run's
leaves works out the fewest nodes that it lacks, fetches them once, derives all
others from its leaves, and reads each leaf's proof off them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.work import with_positions, written
from surveylake.session import join_lookup

RUN_LEVELS = 12
# Name of the tree on the groups' roots. Those of groups are empty or begin with "=".
TOP = "top"
NODES = "tree string, size long, level int, position long, digest string"
PROVED = "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string"


def digest_of(*fields: Column) -> Column:
    """Digest of a row: ``-`` for a null field, else its length in UTF-8 bytes, a colon and its value as text."""

    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)).cast("binary"), 256)


def parent(children: str) -> str:
    return hashlib.sha256(children.encode()).hexdigest()


def _width(size: int, level: int) -> int:
    """Nodes on a level of a tree with ``size`` leaves."""
    return -(-size >> level)


def missing_nodes(known: Iterable[int], level: int, size: int) -> Iterator[tuple[int, int]]:
    """Level and position of the fewest nodes that give the root together with the known ones of a level."""
    known = set(known)
    while _width(size, level) > 1:
        yield from ((level, at ^ 1) for at in sorted(known) if at ^ 1 not in known and at ^ 1 < _width(size, level))
        known, level = {at >> 1 for at in known}, level + 1


def derive(known: dict[int, str], size: int, fetched: dict[tuple[int, int], str]) -> list[dict[int, str]]:
    """All nodes that follow from some leaves and the nodes missing beside them, a dictionary for each level up to the root."""
    levels = []
    while True:
        level = len(levels)
        levels.append(known | {at: digest for (on, at), digest in fetched.items() if on == level})
        if _width(size, level) <= 1:
            return levels
        nodes = levels[-1]
        known = {at >> 1: parent(nodes[at] + nodes.get(at + 1, "")) for at in nodes if at % 2 == 0 and (at + 1 in nodes or at + 1 == _width(size, level))}


def siblings(levels: list[dict[int, str]], position: int) -> list[str | None]:
    """The node beside each one from a leaf to the root; None beside an only child."""
    return [nodes.get(position >> level ^ 1) for level, nodes in enumerate(levels[:-1])]


def fold(digest: str, position: int, beside: Iterable[str | None]) -> str:
    """The root that follows from a leaf and the nodes beside its path."""
    for sibling in beside:
        pair = (sibling or "", digest) if position % 2 else (digest, sibling or "")
        digest, position = parent("".join(pair)), position >> 1
    return digest


def _tree_nodes(leaves: DataFrame, lowest: int, run_levels: int) -> DataFrame:
    """Nodes from the level ``lowest`` on, and all roots, of the trees over ``leaves`` (tree, size, position, digest)."""

    def climb(level: int):
        def up(rows: pd.DataFrame) -> pd.DataFrame:
            tree, size = rows["tree"].iloc[0], int(rows["size"].iloc[0])
            nodes, made = dict(zip(rows["position"], rows["digest"])), []
            for on in range(level + 1, level + 1 + run_levels):
                if _width(size, on - 1) == 1:
                    break
                nodes = {at >> 1: parent(nodes[at] + nodes.get(at + 1, "")) for at in nodes if at % 2 == 0}
                if on >= lowest or _width(size, on) == 1:
                    made += [(tree, size, on, at, digest) for at, digest in nodes.items()]
            return pd.DataFrame(made, columns=["tree", "size", "level", "position", "digest"])

        return up

    largest, level = leaves.agg(F.max("size")).first()[0] or 0, 0
    nodes = leaves.select("tree", "size", F.lit(0).alias("level"), "position", "digest")
    stored = nodes if lowest == 0 else nodes.where("size = 1")
    while largest > 1 << level:
        run = F.shiftright("position", run_levels).alias("run")
        made = written(nodes.groupBy("tree", run).applyInPandas(climb(level), NODES))
        level += run_levels
        stored, nodes = stored.union(made), made.where(F.col("level") == level)
    return stored


def prove(documents: DataFrame, run_levels: int = RUN_LEVELS) -> DataFrame:
    """Proofs for ``documents`` (doc_id, group, leaf, found), one row each.

    ``leaf`` is the digest that a document had when the manifest was made,
    ``found`` the one that it has now; null if it is the same. The result holds
    doc_id, leaf, the root of its group's tree (``subroot``), the ``root`` of
    all, the ``proof`` (the nodes beside its path through both trees, from the leaf up) and
    ``folded_root``, which follows from the proof and what was found. It
    equals ``root`` only for an unchanged document.

    Leaves stand in the order of doc_id, those with the same one in that of
    their digests, and groups in that of their names' UTF-8 bytes; nulls come first.
    Without documents there are no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    leaves = written(documents.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "found"))
    leaves = with_positions(leaves, "tree", "doc_id", "digest")
    nodes = _tree_nodes(leaves, run_levels, run_levels)
    roots = nodes.where("size <= shiftleft(1L, level)").select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest")
    roots = written(with_positions(roots, "tree", "name"))
    nodes = written(nodes.union(_tree_nodes(roots, 0, run_levels)))
    groups = roots.select(F.col("name").alias("tree"), F.col("position").alias("place"), F.col("size").alias("groups"))

    leaves = join_lookup(leaves.withColumn("run", F.shiftright("position", run_levels)), groups, "tree", "inner")
    runs = leaves.groupBy("tree", "run").agg(*(F.first(c).alias(c) for c in ("size", "place", "groups")))

    def missing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                if r.size > 1 << run_levels:
                    rows += [(r.tree, r.run, r.tree, *node) for node in missing_nodes([r.run], run_levels, r.size)]
                rows += [(r.tree, r.run, TOP, *node) for node in missing_nodes([r.place], 0, r.groups)]
            yield pd.DataFrame(rows, columns=["tree", "run", "of", "level", "position"])

    wanted = runs.mapInPandas(missing, "tree string, run long, of string, level int, position long")
    fetched = join_lookup(wanted, nodes.select(F.col("tree").alias("of"), "level", "position", "digest"), ["of", "level", "position"], "inner")

    def proofs(run: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        if run.empty:
            return pd.DataFrame(columns=["doc_id", "leaf", "subroot", "root", "proof", "folded_root"])
        size, place, groups = (int(run[c].iloc[0]) for c in ("size", "place", "groups"))
        own, top = {}, {}
        for r in fetched.itertuples():
            (top if r.of == TOP else own)[r.level, r.position] = r.digest
        levels = derive(dict(zip(run["position"], run["digest"])), size, own)
        subroot = levels[-1][0]
        top_levels = derive({place: subroot}, groups, top)
        root, above = top_levels[-1][0], siblings(top_levels, place)
        paths = [siblings(levels, at) for at in run["position"]]
        folded = [
            root if found is None or found == leaf else fold(fold(found, at, path), place, above)
            for leaf, found, at, path in zip(run["digest"], run["found"], run["position"], paths)
        ]
        proof = [[s for s in path + above if s is not None] for path in paths]
        columns = {"doc_id": run["doc_id"], "leaf": run["digest"], "subroot": subroot, "root": root, "proof": proof, "folded_root": folded}
        return pd.DataFrame(columns)

    return leaves.groupBy("tree", "run").cogroup(fetched.groupBy("tree", "run")).applyInPandas(proofs, PROVED)
