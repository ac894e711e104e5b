"""The whole pipeline over documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, lang string, ids string, document int, version long"


def write(spark, folder, docs, labels):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def say():
    rng = random.Random(3)
    return lambda n: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(4000)}" for _ in range(n)) + "."


def test_every_stage_takes_effect(spark, say, tmp_path):
    passage, copied = say(60), say(200)
    texts = [say(150) for _ in range(40)]
    texts += [copied, copied, copied.replace(".", " end."), f"{say(100)} {passage}", f"{say(100)} {passage} {say(20)}"]
    texts += [None, "", " \n\t", "spam " * 300, say(12_000)]
    docs = [(k, text, [None, "a", "b"][k % 3], None, "own", k, 5) for k, text in enumerate(texts)]
    docs += [docs[0], (None, say(90), "a", None, None, None, None)]
    write(spark, tmp_path, docs, [(k, 1) for k in range(20)] + [(48, 0), (46, None)])

    docs, after = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert number == 4 or docs.columns == columns
        after.append(docs.collect())
    good, single, cut, mixed, encoded = after

    key = lambda row: -1 if row.doc_id is None else row.doc_id
    assert sorted(map(key, good)) == sorted([-1, 0, *range(45), 49])
    assert sorted(map(key, single)) == sorted([-1, *range(41), 43, 44, 49])
    left = {r.doc_id: r.text for r in cut}
    assert passage in left[43] and passage[:40] not in left[44]
    assert all(left[r.doc_id] == r.text for r in single if r.doc_id != 44)

    words = lambda rows, source: sum(len(r.text.split()) for r in rows if r.source == source)
    total = sum(words(cut, source) for source in ("a", "b", None))
    assert sum(words(mixed, source) for source in ("a", "b", None)) == pytest.approx(total, rel=0.03)
    assert len(encoded) == len(mixed) and all(len(r.ids) > 50 for r in encoded)
    assert all(r.version == 5 for r in encoded if r.doc_id is not None)


def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
