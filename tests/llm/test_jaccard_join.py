"""Near duplicates against brute force over all pairs, and the pruning rule against the beta posterior."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from parcelhouse.llm import jaccard_join
from parcelhouse.llm.components import connected
from parcelhouse.llm.jaccard_join import join_near_duplicates, least_matches, without_near_duplicates


def grams(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(1, len(words)))))


def classes(links: list[tuple[int, int]], nodes: int) -> list[int]:
    label = list(range(nodes))
    for a, b in links:
        old, new = sorted((label[a], label[b]), reverse=True)
        label = [new if x == old else x for x in label]
    return label


def test_equals_brute_force(spark, odd_texts, monkeypatch):
    """Made-up texts with chains of edits, so that some classes hold together by links of a few only."""
    rng = random.Random(4)
    texts = list(odd_texts)
    for _ in range(12):
        words = [f"q{rng.randint(0, 5000)}" for _ in range(120)]
        for _ in range(15):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.choice([1, 2, 3])):
                words[rng.randrange(len(words))] = f"e{rng.randint(0, 10**6)}"
    rng.shuffle(texts)
    sets = [grams(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    want = classes(links, len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string").repartition(4)
    got = {r.document.doc_id: r for r in join_near_duplicates(docs).collect()}
    assert [got[i].class_id for i in range(len(texts))] == want
    linked = Counter(x for pair in links for x in pair)
    assert all((got[i].n_links > 0) == (i in linked) for i in got)
    assert {i: got[i].n_links for i in got} == {i: linked[i] for i in got}
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 4)
    monkeypatch.setattr(jaccard_join, "GRAM_NODES", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        assert {r.document.doc_id: r.n_links for r in join_near_duplicates(docs).collect()} == {i: linked[i] for i in got}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    kept = without_near_duplicates(docs.union(docs.limit(9)))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, str(r.text)) for r in kept.collect() if grams(r.text)) == [(i, texts[i]) for i in sorted(set(want)) if sets[i]]


def test_pages_of_one_template(spark, monkeypatch):
    """Made-up pages with the same 80 words and a few of their own: only those with the fewest are similar."""
    monkeypatch.setattr(jaccard_join, "GRAM_NODES", 8)
    rng = random.Random(9)
    template = " ".join(f"t{k}" for k in range(80))
    texts = [f"{template} " + " ".join(f"p{page}w{k}" for k in range(rng.randint(4, 30))) for page in range(150)]
    sets = [grams(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.document.doc_id: r for r in join_near_duplicates(docs).collect()}
    linked = Counter(x for pair in links for x in pair)
    assert [got[i].class_id for i in range(len(texts))] == classes(links, len(texts))
    assert {i: got[i].n_links for i in got} == {i: linked[i] for i in got}


def test_crossing_pairs_of_a_frequent_gram(spark, monkeypatch):
    """Sizes and positions made up for the test; matching them in cells finds the pairs that a plain loop finds."""
    rng = random.Random(5)
    rows = [(node, gram, size, rng.randint(-(-size * 4 // 5), size)) for gram in range(3) for node in range(90) for size in [rng.randint(1, 60)]]
    labels = {node: rng.choice([0, 0, 1, 2]) for node in range(60)}
    want = set()
    for a, gram, size, rest in rows:
        for b, other, its_size, its_rest in rows:
            if a < b and gram == other and labels.get(a, a) != labels.get(b, b) and min(rest, its_rest) * 9 >= 4 * (size + its_size):
                want.add((a, b))
    frame = spark.createDataFrame(rows, "node long, gram long, size long, rest int")
    known = spark.createDataFrame(list(labels.items()), "node long, label long")
    for nodes in (1000, 7):
        monkeypatch.setattr(jaccard_join, "GRAM_NODES", nodes)
        assert {tuple(r) for r in jaccard_join._crossing(frame, known, 0.8).collect()} == want


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a  b c"), (None, None), (4, "")], "doc_id long, text string")
    got = {str(r.document.doc_id) + str(r.class_id): r.first for r in join_near_duplicates(docs).collect()}
    assert got == {"None3": False, "33": True, f"None{2**63 - 1}": True, "44": True}
    assert join_near_duplicates(docs.limit(0)).count() == 0


def test_many_texts_under_one_id(spark):
    """Texts made up for the test, none like another."""
    docs = spark.range(5000).selectExpr("if(id % 2 = 0, null, 7L) AS doc_id", "concat_ws(' ', transform(sequence(1, 8), k -> concat('t', id, 'x', k))) AS text")
    assert without_near_duplicates(docs).count() == 5000


def test_posterior_and_components(spark):
    for compared in (20, 60, 100):
        grid = np.linspace(0, 1, 200_001)
        least = least_matches(compared)
        for matches, over in ((least, True), (least - 1, False)):
            weight = grid**matches * (1 - grid) ** (compared - matches)
            assert (weight[grid >= 0.8].sum() / weight.sum() >= 1e-5) == over
    edges = [(k, k + 1) for k in range(60) if k != 30] + [(100, 7), (200, 201)]
    labels = {r.node: r.label for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    groups = {frozenset(n for n in labels if labels[n] == x) for x in labels.values()}
    assert groups == {frozenset([*range(31), 100]), frozenset(range(31, 61)), frozenset([200, 201])}
