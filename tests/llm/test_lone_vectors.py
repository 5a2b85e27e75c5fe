"""Which vectors the neighbour search compares with each other. All vectors are made up for the test."""

import numpy as np

from crawlbase.llm import neighbours


def test_pairs_of_old_links_are_not_compared_again(spark):
    table = np.random.default_rng(4).normal(0, 1, (8, 6))
    members = [(k, bytearray(neighbours._code(v / np.linalg.norm(v))), -2.0, k < 2) for k, v in enumerate(table)]
    old = [(node, code, least, False) for node, code, least, _ in members]
    lists = spark.createDataFrame([(members,), (old,)], "members array<struct<node: long, code: binary, least: float, fresh: boolean>>")
    found = {(row.node, row.other) for row in neighbours._closest_of_lists(lists, 7).collect()}
    assert found == {(a, b) for a in range(8) for b in range(8) if a != b and min(a, b) < 2}


def test_lone_queries_get_the_closest_of_all_nodes(spark):
    table = np.random.default_rng(3).normal(0, 1, (40, 6))
    codes = spark.createDataFrame([(k, bytearray(neighbours._code(v))) for k, v in enumerate(table)]
                                  + [(99, bytearray(neighbours._code(np.ones(2))))], "node long, code binary")
    asked = spark.createDataFrame([(0,), (1,), (99,)], "query long")
    near = spark.createDataFrame([(1, other) for other in range(30, 35)] + [(0, 7)], "query long, other long")
    found = {}
    for row in neighbours._filled_up(near, asked, codes, least=5, measured=8).collect():
        found.setdefault(row.query, set()).add(row.other)
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    closest = np.argsort(-(unit @ unit[0]))[1:6].tolist()
    assert found.keys() == {0, 1} and found[1] == set(range(30, 35)) and found[0] >= {7, *closest} and len(found[0]) <= 9
