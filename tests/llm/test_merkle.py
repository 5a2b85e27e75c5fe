"""Manifests and their proofs against a plain recursive version. All rows are made up for the tests."""

from hashlib import sha256
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from crawlbase.llm import merkle

# Blocks of nine leaves, so that few rows already make several blocks and rounds.
LOW = 2


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes):
    """All levels of one tree, from its leaves to its top."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][k:k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, place):
    found = []
    for level in levels[:-1]:
        start = place // 3 * 3
        found += [node for k, node in enumerate(level[start:start + 3], start) if k != place]
        place //= 3
    return found


def plain_leaf(values):
    return digest(["-" if value is None else f"{len(str(value).encode())}:{value}" for value in values])


def test_every_proof_equals_the_plain_tree(spark):
    rows = [(k, source, f"é {k}\n") for source, n in ((None, 1), ("", 2), ("a", 100), ("ß", 28), ("b", 3)) for k in range(n)]
    rows += [(None, "a", None), (7, "a", "other"), (7, "a", "é 7\n")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    table = docs.select("doc_id", "source", merkle.leaf(F.col("doc_id"), F.col("text")).alias("node"),
                        merkle.leaf(F.col("doc_id"), F.translate("text", "\n", "")).alias("claimed"), F.lit(1).alias("tree"))
    manifest = merkle.build(table, "source", "doc_id", height=LOW)
    found = merkle.prove(manifest, manifest.leaves).collect()

    order = lambda row: (row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0, plain_leaf((row[0], row[2])))
    trees = {source: [(row, plain_leaf((row[0], row[2]))) for row in group]
             for source, group in groupby(sorted(rows, key=order), lambda row: row[1])}
    levels = {source: plain_levels([node for _, node in leaves]) for source, leaves in trees.items()}
    top = plain_levels([levels[source][-1][0] for source in trees])
    want = []
    for number, (source, leaves) in enumerate(trees.items()):
        for place, (row, node) in enumerate(leaves):
            proof = digest(siblings(levels[source], place) + siblings(top, number))
            want.append((row[0], node, levels[source][-1][0], top[-1][0], proof, row[2] is None or "\n" not in row[2]))
    # The two equal rows have different places, and so different proofs.
    assert sorted(map(repr, want)) == sorted(repr((*row[:5], row.verified)) for row in found)
    assert all((row.folded_root == row.root) == row.verified for row in found)


def test_some_rows_need_few_further_nodes(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.sha2(F.col("id").cast("string"), 256).alias("node"))
    manifest = merkle.build(docs.withColumn("claimed", F.col("node")), "source", "doc_id", height=LOW)
    found = merkle.prove(manifest, manifest.leaves.where("doc_id % 7 = 3")).collect()
    assert len(found) == 29 and all(row.verified for row in found)


def test_missing_nodes_are_the_fewest():
    assert merkle.missing(np.arange(9), 27) == [(2, 1), (2, 2)]
    assert merkle.missing(np.array([0, 5]), 7) == [(0, 1), (0, 2), (0, 3), (0, 4), (1, 2)]
    assert merkle.missing(np.array([0]), 1) == []


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, "x", "x")], "doc_id long, source string, node string, claimed string")
    manifest = merkle.build(docs, "source", "doc_id")
    assert manifest.root == "x"
    assert merkle.prove(manifest, manifest.leaves).first().proof_sha256 == digest([])
    manifest = merkle.build(docs.limit(0), "source", "doc_id")
    assert manifest.root == "" and merkle.prove(manifest, manifest.leaves).count() == 0
