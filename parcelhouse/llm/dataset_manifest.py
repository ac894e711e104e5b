"""A Merkle manifest of a dataset: one digest for all documents, and for each one the proof that it belongs to them.

Each document is a leaf, the leaves of a group (a language, say) form a tree, and the roots of these trees form one more.
A node is the SHA-256 of up to eight children. Hashing its children one after another passes through a state before each
child's slot, and the node keeps copies of these states. To see what a changed child would make of the node, folding
resumes the state before its slot and hashes only the new child and the siblings to its right.

Trees are built in blocks of 4,096 leaves, one block to a task at a time; only the digests of blocks go on to the next
levels. On the way back each block gets the siblings on its path to the root once, for all its documents. Texts are
hashed where they are read, so only digests are shuffled.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.tables import numbered, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CHILDREN = 8
#: Levels that are built at once, and the nodes of a block that has so many.
LEVELS = 4
BLOCK = CHILDREN**LEVELS
_DIGEST = 64

_NODES = "tree string, place long, size long, digest string"
_PATHS = "tree string, place long, root string, steps array<struct<before: string, after: string>>"
_PROOFS = "tree string, id long, leaf string, root string, proof_sha256 string, folded_root string, verified boolean"


class Node:
    """A digest over children, with a copy of the hash state before each child's slot."""

    def __init__(self, children: list[bytes]):
        self._text, self._states, state = b"".join(children), [], sha256()
        for child in children:
            self._states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def step(self, slot: int) -> tuple:
        """What folding needs at a slot: the state before it, and the siblings on its left and right."""
        at = slot * _DIGEST
        return self._states[slot], self._text[:at], self._text[at + _DIGEST :]


def _resumed(before: str, after: str) -> tuple:
    return sha256(before.encode()), before.encode(), after.encode()


def _fold(digest: bytes, steps: list[tuple]) -> bytes:
    for state, _, after in steps:
        state = state.copy()
        state.update(digest + after)
        digest = state.hexdigest().encode()
    return digest


def _levels(digests: list[bytes], size: int) -> tuple[list[list[Node]], bytes]:
    """The nodes above the digests of a block, level by level, and the block's own digest. `size` counts the tree's nodes."""
    levels = []
    while size > 1 and len(levels) < LEVELS:
        nodes = [Node(digests[k : k + CHILDREN]) for k in range(0, len(digests), CHILDREN)]
        levels.append(nodes)
        digests, size = [node.digest for node in nodes], -(-size // CHILDREN)
    return levels, digests[0]


def _steps(levels: list[list[Node]], place: int) -> list[tuple]:
    return [nodes[place // CHILDREN ** (k + 1)].step(place // CHILDREN**k % CHILDREN) for k, nodes in enumerate(levels)]


def _block(rows: pa.Table, column: str) -> tuple[pa.Table, list[list[Node]], bytes]:
    rows = rows.sort_by("place")
    return rows, *_levels([x.encode() for x in rows[column].to_pylist()], rows["size"][0].as_py())


def _block_digest(rows: pa.Table) -> pa.Table:
    first = rows.slice(0, 1).to_pylist()[0]
    digest = _block(rows, "digest")[2].decode()
    return pa.table({"tree": [first["tree"]], "place": [first["place"] // BLOCK], "size": [-(-first["size"] // BLOCK)], "digest": [digest]})


def _block_paths(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The path to the root for each node of a block, from the path of the block."""
    rows, levels, _ = _block(rows, "digest")
    above = above.to_pylist()[0]
    steps = [[{"before": b.decode(), "after": a.decode()} for _, b, a in _steps(levels, place % BLOCK)] + above["steps"] for place in rows["place"].to_pylist()]
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return pa.table({"tree": rows["tree"], "place": rows["place"], "root": pa.array([above["root"]] * len(rows), pa.string()), "steps": pa.array(steps, kind)})


def _block_proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and folded root for each leaf of a block."""
    rows, levels, _ = _block(rows, "leaf")
    above = above.to_pylist()[0]
    upper = [_resumed(**step) for step in above["steps"]]
    proofs, folded = [], []
    for place, received in zip(rows["place"].to_pylist(), rows["received"].to_pylist(), strict=True):
        steps = _steps(levels, place % BLOCK) + upper
        proofs.append(sha256(b"".join(before + after for _, before, after in steps)).hexdigest())
        folded.append(_fold(received.encode(), steps).decode())
    root = [above["root"]] * len(rows)
    same = [x == above["root"] for x in folded]
    return pa.table({"tree": rows["tree"], "id": rows["id"], "leaf": rows["leaf"], "root": root, "proof_sha256": proofs, "folded_root": folded, "verified": same})


def _tops(nodes: DataFrame) -> DataFrame:
    """The digests of all blocks, which are the nodes of the same trees some levels up."""
    return stored(nodes.select("tree", "place", "size", "digest").groupBy("tree", _block_of("place")).applyInArrow(_block_digest, _NODES))


def _block_of(place: str) -> Column:
    return F.floor(F.col(place) / BLOCK).alias("block")


def _paths(nodes: DataFrame) -> DataFrame:
    """`root` and `steps`, the siblings on the way to it, for each node of some trees."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "place", F.col("digest").alias("root"), F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("steps"))
    above = _paths(_tops(nodes))
    return stored(nodes.groupBy("tree", _block_of("place")).cogroup(above.groupBy("tree", "place")).applyInArrow(_block_paths, _PATHS))


def digest_of(values: list[Column]) -> Column:
    """The SHA-256 of values as text, each with its length in bytes and a colon before it; a null is a hyphen."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def dataset_manifest(
    docs: DataFrame, received: dict[str, Column] | None = None, id_column: str = "doc_id", group_column: str = "lang", fields: tuple[str, ...] = FIELDS
) -> DataFrame:
    """One row per row of `docs`: `id`, `leaf`, `subroot`, `root`, `proof_sha256`, `folded_root`, `verified`.

    `leaf` digests the document's `fields`. The leaves of a group are ordered by id, and `subroot` is the root of their
    tree, or the leaf itself if it is alone. The subroots, ordered by group, lead to `root` in the same way. The proof is
    the siblings on that way, level by level and from left to right, digested.

    `received` names fields whose values may have changed since, and gives what they are now. `folded_root` is what the
    document as received makes of the root, and `verified` says whether that is still the root. Null ids and groups come
    in order as well: ids last, groups first. Rows that repeat an id are ordered by their digests. Without rows there is
    no root.
    """
    now = [(received or {}).get(name, docs[name]) for name in fields]
    group = docs[group_column].cast("string")
    leaves = docs.select(
        docs[id_column].cast("long").alias("id"),
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        docs[id_column].isNull().alias("lost"),
        digest_of([docs[name] for name in fields]).alias("leaf"),
        digest_of(now).alias("received"),
    )
    leaves = stored(numbered(stored(leaves), "tree", ["lost", "id", "leaf"]).drop("lost"))

    tops = _tops(leaves.withColumnRenamed("leaf", "digest"))
    subroots = tops
    while not subroots.where("size > 1").isEmpty():
        subroots = _tops(subroots)
    groups = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "tree", ["group"])
    groups = stored(groups)
    roots = _paths(groups).join(groups.select("place", "group", F.col("digest").alias("subroot")), "place")
    roots = stored(roots.select(F.col("group").alias("tree"), "subroot", "root", F.col("steps").alias("last_steps")))

    # A block's way leads to the root of its tree and on from there.
    own = _paths(tops).drop("root").join(roots, "tree")
    above = own.select("tree", "place", "root", F.concat("steps", "last_steps").alias("steps"))
    proofs = leaves.groupBy("tree", _block_of("place")).cogroup(above.groupBy("tree", "place")).applyInArrow(_block_proofs, _PROOFS)
    return proofs.join(roots.select("tree", "subroot"), "tree").select("id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
