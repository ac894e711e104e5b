"""Spelling groups against a comparison of all pairs of words. The words are made up for the test."""

from __future__ import annotations

import random

import pytest

from parcelhouse.llm.spelling_variants import count_words, group_spelling_variants, word_occurrences


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return out - {word}


def plain(times: dict[str, int]) -> list[tuple]:
    letters = "".join(sorted(set("".join(times))))
    near = {w: [v for v in edits(w, letters) if v in times] for w in times}
    form = {}
    for w, n in times.items():
        best = min(near[w], key=lambda v: (-times[v], v), default=None)
        form[w] = best if best is not None and times[best] >= 2 * n else None

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w

    return sorted((w, form[w], root(w), n, len(near[w]), form[w] and times[form[w]]) for w, n in times.items())


@pytest.mark.parametrize("most_words", [2048, 3])
def test_equals_comparison_of_all_pairs(spark, most_words):
    rng = random.Random(4)
    words = {"".join(rng.choices("abéz", k=rng.randint(1, 7))) for _ in range(900)}
    words |= {"x" * k for k in (1, 2, 3, 70, 71, 150, 151, 500)} | {"x" * 70 + "y", "y" + "x" * 499, "lone"}
    times = {w: rng.choice([1, 2, 3, 8, 16, 40]) for w in sorted(words)}
    table = spark.createDataFrame([(w, n, 1) for w, n in times.items()], "word string, n int, near int").repartition(5)
    got = group_spelling_variants(table, most_words=most_words).collect()
    assert sorted(map(tuple, got)) == plain(times)
    assert any(r.root != r.form and r.form for r in got)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ d'Hotel x9hotel\nHOTEL"), (2, None), (None, "hotel"), (3, "")], "doc_id long, text string")
    found = word_occurrences(docs)
    assert sorted(r.word for r in found.collect()) == sorted(["Été", "ÉtÉ", "d", "hotel", "x", "hotel", "hotel", "hotel"])
    assert [tuple(r) for r in count_words(found).collect()] == [("hotel", 4)]


def test_no_words(spark):
    assert group_spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
