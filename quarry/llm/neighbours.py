"""Approximate nearest neighbours by largest inner product: NN-descent and greedy graph search.

1. Equal vectors become one node, so thousands of copies cannot fill each other's
   neighbour lists.
2. Random hyperplanes deal the nodes into leaves of bounded size, several times over;
   the best neighbours inside each leaf start the graph.
3. NN-descent: in every round each node brings the neighbours it lists and the nearest
   that list it together, and those that are closer to each other than what they
   know take note.  The rounds are Spark joins of neighbours with neighbours; they
   end when few lists change.  Nodes of near leaves work together: a vector travels
   once to each group that needs it, not once for every link.
4. A query follows the graph greedily from its own neighbours: it looks at all
   neighbours of its nearest nodes, in both directions, until no nearer node turns up.

Vectors travel in half precision; results are scored again in double precision on the
original vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

TREES, LEAF = 16, 2048
DEGREE, PER_LEAF, PER_ROUND = 32, 12, 8
ROUNDS, SETTLED = 8, 0.04
BEAM, STEPS = 64, 4
NODES_PER_TASK = 4096
GROUPS, GROUP_NODES = 4, 1 << 14

_LISTS = "node long, ids array<long>, scores array<float>"


def _vectors(column: pa.Array) -> np.ndarray:
    """Half-precision vectors of a binary column, as single precision."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, np.float16).reshape(len(column), -1).astype(np.float32)


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float32)
        rows = flat.reshape(len(batch), -1) if len(batch) else flat.reshape(0, 1)
        # One scale for all keeps the order of inner products and avoids overflow.
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([r.tobytes() for r in rows.astype(np.float16)], pa.binary())], ["node", "vector"])


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column and the row each is in."""
    sizes = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), sizes)


def _best(nodes: np.ndarray, others: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` best different others of every node, ordered by node and score, and where each node starts."""
    order = np.lexsort((others, nodes))
    nodes, others, scores = nodes[order], others[order], scores[order]
    new = np.ones(len(nodes), bool)
    new[1:] = (nodes[1:] != nodes[:-1]) | (others[1:] != others[:-1])
    nodes, others, scores = nodes[new], others[new], scores[new]
    order = np.lexsort((others, -scores, nodes))
    nodes, others, scores = nodes[order], others[order], scores[order]
    starts = np.flatnonzero(np.diff(nodes, prepend=nodes[:1] - 1)) if len(nodes) else np.empty(0, np.int64)
    rank = np.arange(len(nodes)) - np.repeat(starts, np.diff(np.append(starts, len(nodes))))
    keep = rank < most
    nodes, others, scores = nodes[keep], others[keep], scores[keep]
    return nodes, others, scores, np.flatnonzero(np.diff(nodes, prepend=nodes[:1] - 1)) if len(nodes) else starts


def _lists(nodes: np.ndarray, others: np.ndarray, scores: np.ndarray, most: int,
           ids: np.ndarray | None = None) -> pa.RecordBatch:
    """One row a node with its best others; with ``ids``, both are given by their place in it."""
    nodes, others, scores, starts = _best(nodes, others, scores, most)
    if ids is not None:
        nodes, others = ids[nodes], ids[others]
    bounds = np.append(starts, len(nodes)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(nodes[starts]), pa.ListArray.from_arrays(bounds, others),
         pa.ListArray.from_arrays(bounds, scores.astype(np.float32))], ["node", "ids", "scores"])


def _leaves(dimensions: int, bits: int) -> Callable:
    """The leaf of every node in each tree: the sides of random hyperplanes it lies on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(3).normal(size=(dimensions, TREES * bits)).astype(np.float32)
        for batch in batches:
            sides = (_vectors(batch.column(1)) @ planes > 0).reshape(len(batch), TREES, bits) if len(batch) else \
                np.zeros((0, TREES, bits), bool)
            leaf = (sides * (1 << np.arange(bits))).sum(axis=2) * TREES + np.arange(TREES)
            bounds = np.arange(len(batch) + 1, dtype=np.int32) * TREES
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(bounds, leaf.ravel().astype(np.int64))],
                ["node", "vector", "leaves"])
    return run


def _within_leaf(leaf: pa.Table) -> pa.Table:
    nodes = leaf["node"].to_numpy()
    vectors = _vectors(leaf["vector"].combine_chunks())
    if len(nodes) < 2:
        return pa.Table.from_batches([_lists(*(np.empty(0, t) for t in (np.int64, np.int64, np.float32)), 1)])
    most = min(PER_LEAF, len(nodes) - 1)
    found = []
    for start in range(0, len(nodes), 512):
        scores = vectors[start:start + 512] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        near = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        found.append((np.repeat(nodes[start:start + 512], most), nodes[near].ravel(),
                      np.take_along_axis(scores, near, 1).ravel()))
    return pa.Table.from_batches([_lists(*map(np.concatenate, zip(*found)), most)])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join all lists of each node in a partition; ``fresh`` marks what is not in its list of the last round."""
    parts = []
    for batch in batches:
        others, row = _flat(batch.column(1))
        parts.append((batch.column(0).to_numpy()[row], others, _flat(batch.column(2))[0],
                      batch.column(3).to_numpy(zero_copy_only=False)[row]))
    if not parts:
        return
    nodes, others, scores, known = map(np.concatenate, zip(*parts))
    lists = _lists(nodes, others, scores, DEGREE)
    order = np.lexsort((others[known], nodes[known]))
    before = np.rec.fromarrays([nodes[known][order], others[known][order]])
    flat, row = _flat(lists.column(1))
    now = np.rec.fromarrays([lists.column(0).to_numpy()[row], flat])
    fresh = ~np.isin(now, before) if len(before) else np.ones(len(now), bool)
    yield pa.RecordBatch.from_arrays(
        [*lists.columns, pa.ListArray.from_arrays(lists.column(1).offsets, pa.array(fresh))],
        ["node", "ids", "scores", "fresh"])


def _introduce(links: pa.Table, members: pa.Table) -> pa.Table:
    """Compare the members that each centre brings together, and tell each the best it did not know."""
    order = np.argsort(members["node"].to_numpy())
    nodes, worst = (members[c].to_numpy()[order] for c in ("node", "worst"))
    vectors = _vectors(members["vector"].combine_chunks())[order]
    centre, fresh = links["centre"].to_numpy(), links["fresh"].to_numpy()
    member = np.searchsorted(nodes, links["member"].to_numpy()).astype(np.int32)
    # Two that list each other are linked twice; one fresh link makes both fresh.
    order = np.lexsort((~fresh, member, centre))
    centre, member, fresh = centre[order], member[order], fresh[order]
    once = np.append(True, (centre[1:] != centre[:-1]) | (member[1:] != member[:-1]))
    centre, member, fresh = centre[once], member[once], fresh[once]

    starts = np.flatnonzero(np.append(True, centre[1:] != centre[:-1]))
    sizes = np.diff(np.append(starts, len(centre)))
    slots = np.full((len(starts), max(sizes.max(), PER_ROUND)), -1)
    slots[np.repeat(np.arange(len(starts)), sizes), np.arange(len(centre)) - np.repeat(starts, sizes)] = np.arange(len(centre))
    found = []
    for at in range(0, len(slots), 256):
        s = slots[at:at + 256]
        v = vectors[member[s]]
        scores = v @ v.transpose(0, 2, 1)
        absent = s < 0
        useless = absent[:, :, None] | absent[:, None, :] | ~(fresh[s][:, :, None] | fresh[s][:, None, :])
        scores[useless | np.eye(s.shape[1], dtype=bool)] = -np.inf
        near = np.argpartition(-scores, PER_ROUND - 1, axis=2)[:, :, :PER_ROUND]
        best = np.take_along_axis(scores, near, 2)
        other = np.take_along_axis(np.broadcast_to(s[:, None, :], scores.shape), near, 2)
        keep = best > np.where(absent, np.inf, worst[member[s]])[:, :, None]
        own = np.broadcast_to(s[:, :, None], near.shape)[keep]
        found.append((member[own], member[other[keep]], best[keep]))
    return pa.Table.from_batches([_lists(*map(np.concatenate, zip(*found)), DEGREE, nodes)])


def _links(graph: DataFrame) -> DataFrame:
    """Every node as ``centre`` with each ``member`` it lists, and the nearest of those that list it."""
    own = graph.select(F.col("node").alias("centre"), F.inline(F.arrays_zip("ids", "scores", "fresh")))
    back = own.select(F.col("ids").alias("centre"), F.col("centre").alias("ids"), "scores", "fresh")
    nearest = Window.partitionBy("centre").orderBy(F.desc("scores"), "ids")
    back = back.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= DEGREE).drop("place")
    return own.unionByName(back).select("centre", F.col("ids").alias("member"), "fresh")


def _groups(count: int, dimensions: int) -> int:
    """As few groups as memory allows; vectors of more than 64 numbers need smaller ones."""
    return max(-(-count * max(dimensions, 64) // (64 * GROUP_NODES)), GROUPS)


def _homes(dealt: DataFrame, sizes: DataFrame, groups: int) -> DataFrame:
    """The group, of ``groups`` equally large ones, in which the links of each node are worked on.

    A group takes leaves of the first tree that follow each other, and shares a leaf at random
    where it ends inside one.  The fewer groups there are, the fewer copies of a vector travel.
    """
    first = F.col("leaf") % TREES == 0
    starts = sizes.where(first).withColumn("end", F.sum("size").over(Window.orderBy("leaf")))
    count = starts.agg(F.max("end").alias("count"))
    place = F.col("end") - F.col("size") * (F.pmod(F.xxhash64("node"), F.lit(1 << 20)) + 1) / (1 << 20)
    return (dealt.where(first).select("node", "leaf").join(starts, "leaf").crossJoin(F.broadcast(count))
            .select(F.col("node").alias("centre"), F.floor(place * groups / F.col("count")).alias("home")))


def neighbour_graph(nodes: DataFrame, dimensions: int) -> DataFrame:
    """Approximate neighbour lists of all ``nodes`` (``node``, ``vector``), the nearest first.

    Returns ``node, ids, scores`` and ``fresh``, which marks what the last round found; a
    node that is alone has no row.
    """
    count = nodes.count()
    tasks = max(-(-count // NODES_PER_TASK), 2)
    bits = max(1, round(np.log2(max(count / LEAF, 2))))
    dealt = nodes.mapInArrow(_leaves(dimensions, bits), "node long, vector binary, leaves array<long>").select(
        "node", "vector", F.explode("leaves").alias("leaf"))
    # A crowded leaf is split at random, so that no task gets more than about two leaves' worth.
    sizes = dealt.groupBy("leaf").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    parts = sizes.select("leaf", F.ceil(F.col("size") / (2 * LEAF)).cast("int").alias("parts"))
    split = dealt.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("node", "leaf"), "parts"))
    lists = split.groupBy("leaf", "part").applyInArrow(_within_leaf, _LISTS).withColumn("known", F.lit(False))
    full = f"{_LISTS}, fresh array<boolean>"
    graph = stored(lists.repartition(tasks, "node").mapInArrow(_merge, full), "graph")
    homes = stored(_homes(dealt, sizes, _groups(count, dimensions)), "homes")
    for _ in range(ROUNDS):
        links = stored(_links(graph).join(homes, "centre"), "links")
        worst = F.when(F.size("scores") == DEGREE, F.element_at("scores", -1)).otherwise(F.lit(float("-inf")))
        members = (links.select(F.col("home").alias("at"), F.col("member").alias("node")).distinct()
                   .join(nodes.join(graph.select("node", worst.cast("float").alias("worst")), "node"), "node"))
        met = links.groupBy("home").cogroup(members.groupBy("at")).applyInArrow(_introduce, _LISTS)
        graph = stored(met.withColumn("known", F.lit(False))
                       .unionByName(graph.select("node", "ids", "scores", F.lit(True).alias("known")))
                       .repartition(tasks, "node").mapInArrow(_merge, full), "graph")
        new = graph.agg(F.sum(F.size(F.filter("fresh", lambda x: x))) / F.sum(F.size("fresh"))).first()[0]
        if (new or 0) < SETTLED:
            break
    return graph


def _advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the nodes that each query has newly met to its beam; ``open`` marks them."""
    for batch in batches:
        if not len(batch):
            continue
        queries, query = batch["node"].to_numpy(), batch["query"]
        old, row = _flat(batch["ids"])
        sizes = np.diff(batch["met"].offsets.to_numpy())
        met, which = batch["met"].flatten(), np.repeat(np.arange(len(batch)), sizes)
        scores = np.einsum("ij,ij->i", _vectors(query)[which], _vectors(met.field("vector"))) if len(met) else np.empty(0)
        lists = _lists(np.concatenate([queries[row], queries[which]]),
                       np.concatenate([old, met.field("other").to_numpy(zero_copy_only=False)]).astype(np.int64),
                       np.concatenate([_flat(batch["scores"])[0], scores]).astype(np.float32), BEAM)
        flat, at = _flat(lists.column(1))
        own = lists.column(0).to_numpy()
        fresh = ~np.isin(np.rec.fromarrays([own[at], flat]), np.rec.fromarrays([queries[row], old]))
        order = np.argsort(queries)
        yield pa.RecordBatch.from_arrays(
            [*lists.columns, pa.ListArray.from_arrays(lists.column(1).offsets, pa.array(fresh)),
             query.take(pa.array(order[np.searchsorted(queries[order], own)]))], ["node", "ids", "scores", "open", "query"])


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame) -> DataFrame:
    """Follow the graph greedily from every query node; returns ``node, ids`` with up to :data:`BEAM` nearest nodes."""
    ways = stored(_links(graph).groupBy(F.col("centre").alias("at")).agg(F.collect_set("member").alias("next")), "ways")
    beams = stored(graph.drop("fresh").join(queries, "node", "left_semi").join(nodes.withColumnRenamed("vector", "query"), "node")
                   .withColumn("open", F.transform("ids", lambda _: F.lit(True))), "beams")
    for _ in range(STEPS):
        edge = beams.select("node", "ids", F.explode(F.filter(
            F.arrays_zip("ids", "open"), lambda x: x["open"])["ids"]).alias("at"))
        if edge.isEmpty():
            break
        met = (edge.select("node", "at").join(ways, "at")
               .select("node", F.explode("next").alias("other")).where("node != other").distinct()
               .join(nodes.withColumnRenamed("node", "other"), "other")
               .groupBy("node").agg(F.collect_list(F.struct("other", "vector")).alias("met")))
        # A query meets at most the ways of its whole beam, so a row stays small.
        beams = stored(beams.join(met, "node", "left").select(
            "node", "ids", "scores", "query", F.coalesce("met", F.expr("array()").cast(met.schema["met"].dataType)).alias("met"))
            .mapInArrow(_advance, f"{_LISTS}, open array<boolean>, query binary"), "beams")
    return beams.select("node", "ids")


def nearest_neighbours(vectors: DataFrame, is_query: F.Column, id_column: str = "vec_id",
                       vector_column: str = "embedding", most: int = 20) -> DataFrame:
    """Find the ``most`` nearest rows of every row for which ``is_query`` holds, by largest inner product.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``; ties go to the
    smaller id.  Every row but the query's own is a candidate.  Vectors that are null,
    zero, hold null or non-finite components, or have another length than most
    take no part; nor do rows without an id.  Ids are distinct integers.
    """
    e = F.col("vector")
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & F.coalesce(F.forall(
                e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
            .where(F.exists(e, lambda x: x != 0)))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0))

    distinct = stored(rows.groupBy("vector").agg(F.min("id").alias("node")), "distinct_vectors")
    members = stored(rows.join(distinct, "vector").select("id", "node", "asks"), "members")
    nodes = stored(distinct.select("node", "vector").mapInArrow(_pack_vectors, "node long, vector binary"), "vectors")
    asking = members.where("asks").select("node").distinct().checkpoint()
    found = search(neighbour_graph(nodes, usual["size"] if usual else 1), nodes, asking)

    # Scores of the original vectors; a node stands for its copies, the smallest ids first.
    product = F.expr("aggregate(zip_with(query, vector, (a, b) -> double(a) * double(b)), 0D, (s, x) -> s + x)")
    near = found.select("node", F.explode("ids").alias("other")).unionByName(
        asking.select("node", F.col("node").alias("other")))
    scored = (near.join(distinct.withColumnRenamed("vector", "query"), "node")
              .join(distinct.withColumnRenamed("node", "other"), "other")
              .select("node", "other", product.alias("score")))
    copies = (members.withColumn("copy", F.row_number().over(Window.partitionBy("node").orderBy("id")))
              .where(F.col("copy") <= most + 1).select(F.col("node").alias("other"), "id").checkpoint())
    by_node = Window.partitionBy("node").orderBy(F.desc("score"), "id")
    listed = (scored.join(copies, "other").withColumn("place", F.row_number().over(by_node))
              .where(F.col("place") <= most + 1).select("node", "id", "score").checkpoint())
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (members.where("asks").select(F.col("id").alias("query_id"), "node").join(listed, "node")
            .where("id != query_id").withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= most)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
