"""Classes of near copies against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hackney.llm.components import connected_components
from hackney.llm.jaccard_join import ShingleIndex, jaccard_classes


def _shingles(text, n=4):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} if words else set()


def _all_pairs(rows, percent=85):
    sets = {i: _shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("block_shingles", [1_500_000, 400])
def test_classes_equal_those_of_all_pairs(spark, block_shingles):
    draw = random.Random(3)
    texts = [None, "", "  ", "a", "A", "a b", "a b c d", "A B c d"]
    for size in (3, 8, 12, 20, 60, 150):
        for copies in (2, 25):
            base = [f"{draw.choice('abcdefgh')}{draw.randint(0, 40)}" for _ in range(size)]
            for _ in range(copies):
                words = list(base)
                for _ in range(draw.randint(0, max(1, size // 40))):
                    words[draw.randrange(size)] = str(draw.random())
                texts.append(" ".join(words))
    rows = list(zip(draw.sample(range(10**6), len(texts)), texts))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, block int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_classes(docs, block_shingles=block_shingles).collect()}
    assert got == _all_pairs(rows)


@pytest.mark.parametrize("percent", [60, 80, 85, 100])
def test_search_finds_the_partners_of_every_set_near_the_threshold(percent):
    draw = random.Random(percent)
    base = [draw.getrandbits(63) for _ in range(230)]
    sets = [{*draw.sample(base, draw.randint(1, 230)), *(draw.getrandbits(63) for _ in range(draw.randint(0, 9)))} for _ in range(60)]
    sets += [{*draw.sample(base, draw.randint(195, 230)), *(draw.getrandbits(63) for _ in range(draw.randint(0, 9)))} for _ in range(150)]
    sets += [set(base), set(base), {base[0]}, set()]
    bounds = np.cumsum([0, *map(len, sets)])
    index = ShingleIndex(np.array([x for s in sets for x in sorted(s)], dtype=np.uint64), bounds, percent)
    n_links = 0
    for i, own in enumerate(sets):
        expected = [j for j, other in enumerate(sets) if own and 100 * len(own & other) >= percent * len(own | other)]
        assert index.partners(i).tolist() == expected
        n_links += len(expected)
    assert len(sets) < n_links < len(sets) ** 2 or percent == 100


def test_an_empty_table_has_no_classes(spark):
    assert jaccard_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(5, 5), (100, 99), (100, 99)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {99: 99, 100: 99}
