"""Approximate nearest neighbours by cosine: an NN-descent graph and a greedy search over it.

Equal vectors make one node. Random hyperplanes deal the nodes into small cells, whose closest
pairs start the graph. Each round then compares the neighbours of every node, in both
directions, with each other and keeps the closest of each, until hardly any link changes. Pairs
whose links to the node are both older than the last round have been compared before and are left
out. A query
walks the graph from its starting nodes, always on from the closest nodes that it has not left
yet, until it has left them all. Both therefore take as many steps as the table needs. Graph and
walk use vectors of one byte per component; results are measured on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEGREE = 20
PROPOSED = 6
CELL = 2048
TREES = 10
SETTLED = 0.001
BEAM = 100


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` with components in double precision, without vectors that have no direction.

    Left out are rows without an id or a vector, vectors with a null or non-finite component, and
    those of length zero.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
            .where("vec_id is not null and vector is not null").where(sound)
            .where(F.exists("vector", lambda x: x != 0)))


def _unit(batch: pa.Array) -> list[np.ndarray]:
    """Vectors scaled to length one, safe against overflow of the squares."""
    found = []
    for vector in batch.to_pylist():
        vector = np.array(vector)
        vector = vector / np.abs(vector).max()
        found.append(vector / np.linalg.norm(vector))
    return found


def _code(unit: np.ndarray) -> bytes:
    most = np.abs(unit).max()
    return np.float32(most / 127).tobytes() + np.rint(unit * (127 / most)).astype(np.int8).tobytes()


def _decode(codes: list[bytes]) -> np.ndarray:
    table = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
    return table[:, 4:].view(np.int8) * table[:, :4].copy().view(np.float32)


def _nodes(distinct: DataFrame) -> DataFrame:
    """``(node, code, cells)``: the short form of each vector and its cell under each set of hyperplanes."""
    bits = max(0, int(np.ceil(np.log2(max(distinct.count(), 1) / CELL))))

    def run(batches):
        planes = {}
        for batch in batches:
            codes, cells = [], []
            for unit in _unit(batch["vector"]):
                if len(unit) not in planes:
                    planes[len(unit)] = np.random.default_rng(7).standard_normal((TREES * bits, len(unit)))
                signs = (planes[len(unit)] @ unit > 0).reshape(TREES, bits)
                cells.append([f"{len(unit)}/{k}/{''.join('01'[int(s)] for s in row)}" for k, row in enumerate(signs)])
                codes.append(_code(unit))
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(codes, pa.binary()), pa.array(cells, pa.list_(pa.string()))],
                                             ["node", "code", "cells"])

    return distinct.mapInArrow(run, "node long, code binary, cells array<string>").checkpoint()


def _closest_of_lists(lists: DataFrame, each: int) -> DataFrame:
    """``(node, other, likeness)``: for each member of each list, its ``each`` closest other members.

    ``lists`` has arrays of ``(node, code, least, fresh)`` of bounded length in ``members``. Only others
    closer than a member's ``least`` are returned, as it knows enough of the rest. Two members that
    are both not ``fresh`` are not compared.
    """
    def run(batches):
        for batch in batches:
            members = batch["members"]
            flat, ends = members.flatten(), np.cumsum(members.value_lengths().to_numpy())
            all_ids, all_least = flat.field("node").to_numpy(), flat.field("least").to_numpy()
            codes, all_fresh = flat.field("code").to_pylist(), flat.field("fresh").to_numpy(zero_copy_only=False)
            nodes, others, near = [], [], []
            for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
                ids, table = all_ids[start:end], _decode(codes[start:end])
                likeness = table @ table.T
                np.fill_diagonal(likeness, -2)
                known = np.flatnonzero(~all_fresh[start:end])
                likeness[np.ix_(known, known)] = -2
                keep = min(each, len(ids) - 1)
                best = np.argpartition(likeness, -keep, axis=1)[:, -keep:]
                found = np.take_along_axis(likeness, best, 1)
                better = found > all_least[start:end, None]
                nodes.append(np.repeat(ids, better.sum(1)))
                others.append(ids[best][better])
                near.append(found[better])
            if nodes:
                yield pa.RecordBatch.from_pydict({"node": np.concatenate(nodes), "other": np.concatenate(others),
                                                  "likeness": np.concatenate(near).astype(np.float32)})

    compared = lists.where(F.size("members") > 1).where(F.exists("members", lambda member: member["fresh"]))
    return compared.mapInArrow(run, "node long, other long, likeness float")


def _closest(links: DataFrame, of: str, keep: int) -> DataFrame:
    """The ``keep`` closest others of each node; repeated links count once."""
    order = Window.partitionBy(of).orderBy(F.desc("likeness"), "other")
    return (links.withColumn("_place", F.dense_rank().over(order)).where(F.col("_place") <= keep)
            .drop("_place").dropDuplicates([of, "other"]))


def _lists(members: DataFrame, key: str, longest: int, deal: int = 0) -> DataFrame:
    """Members gathered by key, those of a large key dealt at random into lists of about ``longest``.

    Another ``deal`` brings other members of a large key together, so all of those count as ``fresh``.
    """
    sizes = members.groupBy(key).agg(F.ceil(F.count("*") / longest).alias("parts"))
    return (members.join(sizes, key).withColumn("part", F.pmod(F.xxhash64("node", key, F.lit(deal)), F.col("parts")))
            .withColumn("fresh", F.col("fresh") | (F.col("parts") > 1))
            .groupBy(key, "part").agg(F.collect_list(F.struct("node", "code", "least", "fresh")).alias("members")))


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """``(node, other, likeness)``: about the ``DEGREE`` closest nodes of each node.

    Rounds end when one changes no more than the share ``SETTLED`` of all links. Links only ever
    give way to closer ones, so that point is always reached.
    """
    codes = nodes.select("node", "code")
    in_cells = nodes.select("node", "code", F.lit(-2.0).cast("float").alias("least"), F.lit(True).alias("fresh"),
                            F.explode("cells").alias("cell"))
    graph = (_closest(_closest_of_lists(_lists(in_cells, "cell", CELL), DEGREE), "node", DEGREE)
             .withColumn("fresh", F.lit(True)).checkpoint())
    links = changed = graph.count()
    deal = 0
    while changed > SETTLED * links:
        deal += 1
        both = (graph.select("node", "other", "fresh").union(graph.select("other", "node", "fresh"))
                .toDF("centre", "node", "fresh").groupBy("centre", "node").agg(F.min("fresh").alias("fresh")))
        known = graph.groupBy("node").agg(F.when(F.count("*") >= DEGREE, F.min("likeness")).otherwise(-2).cast("float").alias("least"))
        members = both.join(codes.join(known, "node"), "node")
        found = _closest_of_lists(_lists(members, "centre", 3 * DEGREE, deal), PROPOSED)
        links_found = (found.withColumn("fresh", F.lit(True)).union(graph.withColumn("fresh", F.lit(False)))
                       .groupBy("node", "other").agg(F.max("likeness").alias("likeness"), F.min("fresh").alias("fresh")))
        graph = _closest(links_found, "node", DEGREE).checkpoint()
        links, changed = graph.count(), graph.where("fresh").count()
    return graph


def _measured(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """``(query, other, likeness)`` of pairs, from the short forms of both."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                likeness = np.einsum("ij,ij->i", _decode(batch["code"].to_pylist()), _decode(batch["query_code"].to_pylist()))
                yield pa.RecordBatch.from_arrays([batch["query"], batch["other"], pa.array(likeness.astype(np.float32))],
                                                 ["query", "other", "likeness"])

    return (pairs.join(codes.toDF("other", "code"), "other").join(codes.toDF("query", "query_code"), "query")
            .where(F.length("code") == F.length("query_code")).mapInArrow(run, "query long, other long, likeness float"))


def _walk(queries: DataFrame, graph: DataFrame, codes: DataFrame, measured: int) -> DataFrame:
    """``(query, other)``: the ``measured`` closest nodes each query met on its way through the graph.

    A query ends its walk when it has left all of the ``BEAM`` closest nodes that it met.
    """
    ways = graph.select("node", "other").union(graph.select("other", "node")).distinct().checkpoint()
    beam = (queries.join(graph.withColumnRenamed("node", "query"), "query")
            .select("query", "other", "likeness", F.lit(False).alias("left_behind")))
    while not beam.where("not left_behind").isEmpty():
        met = (beam.where("not left_behind").select("query", F.col("other").alias("node")).join(ways, "node")
               .select("query", "other").where("query <> other").distinct()
               .join(beam.select("query", "other"), ["query", "other"], "left_anti"))
        beam = _closest(_measured(met, codes).withColumn("left_behind", F.lit(False))
                        .union(beam.withColumn("left_behind", F.lit(True))), "query", BEAM).checkpoint()
    return _closest(beam, "query", measured).select("query", "other")


def _filled_up(near: DataFrame, asked: DataFrame, codes: DataFrame, least: int, measured: int) -> DataFrame:
    """``near`` and, for queries with fewer than ``least`` others, the closest of all nodes.

    This only concerns the rare vectors that no cell links with enough others. They are compared with
    all vectors of their length.
    """
    short = (asked.join(near, "query", "left").groupBy("query").agg(F.count("other").alias("_found"))
             .where(F.col("_found") < least).join(codes.toDF("query", "code"), "query")
             .select("query", F.length("code").alias("size")).checkpoint())
    if short.isEmpty():
        return near
    pairs = short.join(codes.select(F.col("node").alias("other"), F.length("code").alias("size")), "size").where("query <> other")
    return near.union(_closest(_measured(pairs.select("query", "other"), codes), "query", measured).select("query", "other")).distinct()


def _cosine(one: Column, other: Column) -> Column:
    """Cosine in double precision, of vectors first scaled by their largest component."""
    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    def scaled(a: Column) -> Column:
        most = F.array_max(F.transform(a, F.abs))
        return F.transform(a, lambda x: x / most)
    one, other = scaled(one), scaled(other)
    return dot(one, other) / F.sqrt(dot(one, one)) / F.sqrt(dot(other, other))


def nearest(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest other rows found for each query row, nearest first.

    ``vectors`` holds ``(vec_id, embedding)`` and ``is_query`` is a condition on ``vec_id``. Ties go
    to the smaller id. Vectors of different length are never compared.
    """
    rows = usable(vectors)
    firsts = rows.groupBy("vector").agg(F.min("vec_id").alias("node")).checkpoint()
    nodes = _nodes(firsts.select("node", "vector"))
    own = rows.join(firsts, "vector").select("vec_id", "node").checkpoint()
    queries = own.where(is_query)
    codes = nodes.select("node", "code")
    asked = queries.select(F.col("node").alias("query")).distinct()
    measured = 4 * count + 10
    near = _filled_up(_walk(asked, neighbour_graph(nodes), codes, measured).checkpoint(), asked, codes, count, measured)
    near = near.union(asked.select("query", F.col("query").alias("other")))
    originals = firsts.select("node", "vector")
    scored = (near.join(originals.toDF("other", "vector"), "other").join(originals.toDF("query", "query_vector"), "query")
              .select("query", "other", F.when(F.col("query") == F.col("other"), 1.0)
                      .otherwise(_cosine(F.col("query_vector"), F.col("vector"))).alias("score")))
    copies = (own.withColumn("_place", F.row_number().over(Window.partitionBy("node").orderBy("vec_id")))
              .where(F.col("_place") <= count + 1).select(F.col("node").alias("other"), "vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = (scored.join(copies, "other").withColumn("_place", F.row_number().over(best))
               .where(F.col("_place") <= count + 1).select("query", "vec_id", "score"))
    return (queries.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(answers, "query")
            .where("vec_id <> query_id").withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
