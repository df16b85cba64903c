"""Connected components in one task and over several rounds."""

import numpy as np
import pytest

from surveylake.llm import components


def plain_components(links):
    least = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("few", [0, components.FEW_EDGES])
def test_components_match_plain_search(spark, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_EDGES", few)
    rng = np.random.default_rng(few)
    links = [(int(a), int(b)) for a, b in rng.integers(-40, 40, (35, 2))] + [(i, i + 1) for i in range(100, 130)] + [(500, 500)]
    found = components.connected_components(spark.createDataFrame(links + links[:5], "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == plain_components([l for l in links if l[0] != l[1]])
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_chains_take_few_steps():
    rng = np.random.default_rng(1)
    names = rng.permutation(200_000)
    nodes, least = components.least_reached(names[:-1], names[1:])
    assert len(nodes) == 200_000 and (least == 0).all()
