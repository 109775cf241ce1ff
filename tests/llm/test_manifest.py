"""The dataset manifest against a tree that is built node by node."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from branchflow.llm.manifest import folded, leaf_digest, manifest, proof_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and the siblings before and after each leaf's ancestors."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            start = i // 8 * 8
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 8])))
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(*row), row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf for _, leaf, _ in sorted(groups[name])]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    return sorted(
        (
            (*row, trees[name][0], root, digest(*(a + b for a, b in path + top)))
            for name, top in zip(names, tops, strict=True)
            for (_, _, row), path in zip(sorted(groups[name]), trees[name][1], strict=True)
        ),
        key=str,
    )


def test_matches_a_tree_built_node_by_node(spark):
    sizes = {"en": 600, "de": 65, "fr": 64, None: 9, "": 8, "é": 1, "z": 2} | {f"group {i}": 1 for i in range(9)}
    rows = [(10_000 * g + i, name, f"text {i}" if i % 5 else None) for g, (name, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "en", "no id"), (3, "en", "an id twice"), (3, "en", "an id twice"), (3, "en", "and another text")]
    df = spark.createDataFrame(rows, "id long, root string, text string").withColumnRenamed("root", "lang")
    found = manifest(df.withColumn("leaf", leaf_digest(["id", "lang", "text"])).withColumn("root", F.lit("an older one")), "lang", ["id"], "leaf")
    got = found.select("id", "lang", "text", "subroot", "root", proof_digest("path"), folded("leaf", "path").alias("folded")).collect()
    assert sorted((tuple(r)[:-1] for r in got), key=str) == expected(rows)
    assert all(r.folded == r.root for r in got)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    df = spark.range(100).withColumn("leaf", leaf_digest(["id"])).withColumn("group", F.col("id") % 3)
    found = manifest(df, "group", ["id"], "leaf").withColumn("other", folded(leaf_digest([F.col("id") + 1]), "path"))
    assert found.where("other = root").isEmpty()


def test_values_read_differently_if_split_differently(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("-", "abc")], "a string, b string")
    assert rows.select(leaf_digest(["a", "b"])).distinct().count() == 5


def test_one_row_and_none(spark):
    df = spark.range(1).select("id", F.lit("x").alias("lang"), leaf_digest(["id"]).alias("leaf"))
    only = manifest(df, "lang", ["id"], "leaf").first()
    assert only.root == only.subroot == only.leaf and only.path == []
    assert manifest(df.limit(0), "lang", ["id"], "leaf").collect() == []
