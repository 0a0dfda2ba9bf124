"""The co-citation backbone against taking the links one by one."""

from collections import Counter

import pytest

from papergraph.operators.backbone import cocitation_backbone
from papergraph.sources.corpus import read_papers
from papergraph.sources.schema import PAPER
from tests import brute
from tests.compare import data_dir


def plain_backbone(recs):
    ids = {r["id"] for r in recs}
    together = Counter()
    for r in recs:
        cited = sorted({c for c in r["outCitations"] or [] if c in ids})
        together.update((a, b) for i, a in enumerate(cited) for b in cited[i + 1:])
    top = {}

    def find(x):
        while top.setdefault(x, x) != x:
            x = top[x]
        return x

    found = set()
    for (a, b), n in sorted(together.items(), key=lambda link: (-link[1], link[0])):
        if find(a) != find(b):
            top[find(a)] = find(b)
            found.add((a, b, n))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backbone(spark, scale):
    folder = data_dir(scale)
    rows = [tuple(r) for r in cocitation_backbone(read_papers(spark, folder)).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_backbone(brute.load(folder))


def test_backbone_without_papers(spark):
    assert cocitation_backbone(spark.createDataFrame([], PAPER)).count() == 0
