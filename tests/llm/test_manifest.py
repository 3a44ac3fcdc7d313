"""The manifest against a plain Merkle tree, on small tables made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import manifest

COLUMNS = ["id", "kind", "text"]


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from below."""
    level, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for i, own in enumerate(siblings):
            own += level[at[i] ^ 1 : (at[i] ^ 1) + 1]
        level, at = [h(*level[j : j + 2]) for j in range(0, len(level), 2)], [i // 2 for i in at]
    return level[0], siblings


def expected(rows: list[tuple]) -> dict:
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for g in order:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    parts = [tree(list(map(leaf, groups[g]))) for g in order]
    root, upper = tree([p[0] for p in parts])
    return {
        (r[0], leaf(r), subroot, root, "".join(own + above))
        for g, (subroot, siblings), above in zip(order, parts, upper)
        for r, own in zip(groups[g], siblings)
    }


def rows_of(sizes: dict) -> list[tuple]:
    return [(i * 7 % n - 3, kind, None if i % 9 == 0 else f"é{i}") for kind, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"b": 300, None: 5, "é": 1, "Z": 257, "": 2}, {f"k{i}": 1 + i % 3 for i in range(270)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, "id long, kind string, text string").withColumn("leaf", F.lit("other"))
    got = manifest.prove_rows(docs.repartition(3), COLUMNS, "kind", "id").collect()
    assert len(got) == len(rows) and all(r.verified and r.folded_root == r.root for r in got)
    assert {(r.id, r.leaf, r.subroot, r.root, r.siblings) for r in got} == expected(rows)


def test_high_trees_store_one_row_per_block_of_leaves(spark, monkeypatch):
    monkeypatch.setattr(manifest, "STEP", 2)
    monkeypatch.setattr(manifest, "SPREAD", 4)
    monkeypatch.setattr(manifest, "BROADCAST_ROWS", 0)
    rows = rows_of({"a": 700, "b": 65, "c": 64, "d": 17, "e": 3})
    docs = spark.createDataFrame(rows, "id long, kind string, text string")
    got = manifest.prove_rows(docs, COLUMNS, "kind", "id").collect()
    assert all(r.verified for r in got) and {(r.id, r.leaf, r.subroot, r.root, r.siblings) for r in got} == expected(rows)


def test_changed_null_and_repeated_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", None), (2, None, ""), (3, "a", "y")]
    docs = spark.createDataFrame(rows, "id long, kind string, text string")
    claimed = {"text": F.when(F.col("id") == 3, F.lit("z")).otherwise(F.col("text"))}
    got = manifest.prove_rows(docs, COLUMNS, "kind", "id", claimed).collect()
    assert {(r.id, r.leaf, r.subroot, r.root, r.siblings) for r in got} == expected(rows) and len(got) == 5
    assert {r.id for r in got if not r.verified} == {3}
    assert manifest.prove_rows(docs.limit(0), COLUMNS, "kind", "id").count() == 0
