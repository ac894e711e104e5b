"""Manifests against a plain tree in memory. The documents are made up for the test."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from parcelhouse.llm.dataset_manifest import dataset_manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each node the siblings left and right of its way there."""
    ways, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for way, k in zip(ways, at, strict=True):
            run = k - k % 8
            way.append(("".join(level[run:k]), "".join(level[k + 1 : run + 8])))
        at = [k // 8 for k in at]
        level = [digest("".join(level[k : k + 8])) for k in range(0, len(level), 8)]
    return level[0], ways


def plain(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for i, lang, text, now in rows:
        groups.setdefault(lang, []).append((i is None, i or 0, leaf(i, lang, text), leaf(i, lang, now), i))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [climb([x[2] for x in sorted(groups[name], key=lambda x: x[:3])]) for name in names]
    root, last = climb([top for top, _ in trees])
    out = []
    for name, (top, ways), end in zip(names, trees, last, strict=True):
        for (*_, own, now, i), way in zip(sorted(groups[name], key=lambda x: x[:3]), ways, strict=True):
            for before, after in way + end:
                now = digest(before + now + after)
            out.append((str(i), own, top, root, digest("".join(b + a for b, a in way + end)), now, now == root))
    return sorted(out)


def test_equals_plain_tree(spark):
    texts = [None, "", "É x", "Long " * 20_000]
    rows = [(k, "en", f"Text {k}", f"Text {k}" if k % 3 else f"text {k}") for k in range(9000)]
    rows += [(k, f"l{k % 11}", texts[k % 4], texts[k % 4]) for k in range(10_000, 10_130)]
    rows += [(7, None, "A", "A"), (None, None, "B", "b"), (None, "en", "C", "C"), (5, "en", "twice", "twice"), (6, "lone", "a", "a"), (6, "", "a", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string").repartition(5)
    got = dataset_manifest(docs, {"text": docs["tree"]}, fields=("doc_id", "lang", "text")).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == plain(rows)
    assert {r.verified for r in got} == {True, False}


def test_few_documents(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, lang string, text string")
    row = dataset_manifest(docs, fields=("text",)).collect()[0]
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf("x") and row.proof_sha256 == digest("") and row.verified
    assert dataset_manifest(docs.where(F.lit(False)), fields=("text",)).count() == 0
