"""Near-duplicate documents: similarity sketches, banding, and confirmation on full shingle sets.

1. Every text becomes the set of its word shingles and a sketch of it
   (:mod:`quarry.llm.sketches`).  Texts with equal sets collapse into one class.
2. Classes that share a band of sketch coordinates fall into one bucket.  With 28
   bands of 4 coordinates a pair of similarity 0.8 misses all buckets with a
   probability of 4e-7.
3. Every member of a bucket is compared with the bucket's smallest member, on the
   full sets.  This takes as many comparisons as there are members and links most
   groups completely.
4. Buckets whose members still belong to different components are searched for
   further links, pair by pair, in blocks of bounded size.  The sketches rule out
   the pairs that are far from similar, all others are compared on the full sets,
   and links inside one component are not looked for again.

A document's component is labelled with its smallest id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sketches import band_keys, shingle_sets, sketch
from quarry.llm.storage import may_contain, membership_filter, shared, stored
from quarry.llm.words import NON_SPACE, hash_words, mix, text_slices
from quarry.operators.components import connected_components

BINS, BAND_ROWS = 112, 4
BLOCK = 1024


def _set_digest(own: np.ndarray) -> int:
    """A 64-bit digest of a sorted shingle set, as a signed integer."""
    places = np.arange(1, len(own) + 1, dtype=np.uint64)
    total = mix(own ^ mix(places)).sum(dtype=np.uint64) + np.uint64(len(own))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _sets_of(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, list]]:
    """Shingle sets of a text column in slices: first row, elements, bounds, digests (None: no words)."""
    for start, end in text_slices(texts):
        elements, bounds = shingle_sets(hash_words(texts.slice(start, end - start), NON_SPACE), size)
        digests = [_set_digest(elements[a:b]) if b > a else None
                   for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield start, elements, bounds, digests


def _sketch_texts(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for start, elements, bounds, digests in _sets_of(texts, size):
                coordinates = sketch(elements, bounds, BINS)
                keys = band_keys(coordinates, BAND_ROWS).view(np.int64)
                n = len(digests)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(start, n), pa.array(np.diff(bounds)), pa.array(digests, pa.int64()),
                    pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * keys.shape[1], keys.ravel()),
                    pa.array([row.tobytes() for row in mix(coordinates).astype(np.uint8)], pa.binary()),
                ], ["id", "n_shingles", "node", "bands", "coordinates"])
    return run


def _wanted_sets(size: int, ids_filter, nodes_filter) -> Callable:
    """Shingle sets of the texts whose id and set may be wanted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = may_contain(ids_filter.value, batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            texts = batch.column(1).filter(pa.array(keep))
            for _, elements, bounds, digests in _sets_of(texts, size):
                rows = [(d, elements[a:b].tobytes()) for d, a, b in
                        zip(digests, bounds[:-1].tolist(), bounds[1:].tolist()) if d is not None]
                nodes = np.array([d for d, _ in rows], np.int64)
                hit = may_contain(nodes_filter.value, nodes.view(np.uint64))
                yield pa.RecordBatch.from_arrays([
                    pa.array(nodes[hit]), pa.array([s for (_, s), h in zip(rows, hit) if h], pa.binary())],
                    ["node", "elements"])
    return run


def _overlap(a: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of one sorted set with several others."""
    joined = np.concatenate(others)
    at = np.searchsorted(a, joined)
    at[at == len(a)] = 0
    starts = np.cumsum([0, *map(len, others[:-1])])
    return np.add.reduceat((a[at] == joined).astype(np.int64), starts)


def _similar(a: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    common = _overlap(a, others)
    return 100 * common >= percent * (len(a) + np.array([len(x) for x in others]) - common)


def _confirm(percent: int) -> Callable:
    """Keep the pairs whose full sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(k).to_pylist() for k in (2, 3))
            keep = [bool(_similar(np.frombuffer(a, np.uint64), [np.frombuffer(b, np.uint64)], percent)[0])
                    for a, b in zip(left, right)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _links_within(unit: list[dict], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join different components among the members of one block or two."""
    share = percent / 100
    least = share - 5 * (share * (1 - share) / BINS) ** 0.5
    coordinates = np.vstack([np.frombuffer(m["coordinates"], np.uint8) for m in unit])
    bands = np.array([m["bands"] for m in unit])
    sets = [np.frombuffer(m["elements"], np.uint64) for m in unit]
    labels = np.array([m["label"] for m in unit])
    half = np.array([m["half"] for m in unit])
    band = int(np.flatnonzero(bands[0] == unit[0]["key"])[0])
    two_blocks = half.any()
    for i in range(len(unit)):
        others = np.flatnonzero((labels != labels[i]) & ((half > half[i]) if two_blocks else True))
        if not two_blocks:
            others = others[others > i]
        if not len(others):
            continue
        near = (coordinates[others] == coordinates[i]).mean(axis=1) >= least
        near &= ~(bands[others, :band] == bands[i, :band]).any(axis=1)  # compared in an earlier bucket
        others = others[near]
        if not len(others):
            continue
        for j in others[_similar(sets[i], [sets[j] for j in others], percent)]:
            if labels[j] != labels[i]:
                yield unit[i]["node"], unit[j]["node"]
                labels[labels == labels[j]] = labels[i]


def _search_units(percent: int) -> Callable:
    """Search each run of rows with equal (key, first, second) for links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, unit = None, []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if (at := (row["key"], row["first"], row["second"])) != current:
                    found += _links_within(unit, percent) if len(unit) > 1 else ()
                    current, unit = at, []
                unit.append(row)
            yield _pairs(found)
        yield _pairs(list(_links_within(unit, percent)) if len(unit) > 1 else [])
    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["src", "dst"])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Label every document with the smallest id that links of similar texts reach from it.

    Words are separated by ASCII white space and compare with A-Z as a-z.  Two
    documents are linked if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  A shorter text has one
    shingle, its whole sequence; a null text or one without words has none and is
    linked with nothing.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id``
    and ``kept`` (the id is the component's).  Ids are integers.  Rows that repeat an id each get a
    row; if they lead their component, all of them are kept.  A null id never
    leads a component that has another id.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scan = stored(source.mapInArrow(
        _sketch_texts(shingle_words),
        "id long, n_shingles long, node long, bands array<long>, coordinates binary"), "sketches")

    classes = stored(scan.where("node is not null").select("id", "node", "bands", "coordinates")
                     .dropDuplicates(["node"]), "classes")
    keyed = classes.select("node", F.explode("bands").alias("key"))
    buckets = (keyed.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("last"),
                                        F.count(F.lit(1)).alias("members"))
               .where("centre < last").select("key", "centre", "members").checkpoint())
    members = stored(keyed.join(buckets, "key"), "members")

    # Full sets, only of the classes that share a bucket.
    sharing = members.select("node").distinct().checkpoint()
    wanted_ids = shared(spark, membership_filter(
        classes.join(sharing, "node", "left_semi").select(F.coalesce("id", F.lit(0)).alias("id"))))
    wanted_nodes = shared(spark, membership_filter(sharing))
    sets = stored(source.select(F.coalesce("id", F.lit(0)).alias("id"), "text")
                  .mapInArrow(_wanted_sets(shingle_words, wanted_ids, wanted_nodes), "node long, elements binary")
                  .join(sharing, "node", "left_semi").dropDuplicates(["node"]), "sets")

    stars = members.where("node != centre").select("node", "centre").distinct()
    links = (stars.join(sets, "node")
             .join(sets.select(F.col("node").alias("centre"), F.col("elements").alias("others")), "centre")
             .select(F.col("node").alias("src"), F.col("centre").alias("dst"), "elements", "others")
             .mapInArrow(_confirm(percent), "src long, dst long"))
    labels = connected_components(sharing.select(F.col("node").alias("id")), links).select(
        F.col("id").alias("node"), F.col("component").alias("label")).checkpoint()

    more = _links_between_components(members, labels, classes, sets, percent)
    merged = connected_components(labels.select(F.col("label").alias("id")), more).select(
        F.col("id").alias("label"), F.col("component").alias("merged"))
    labels = labels.join(merged, "label").select("node", "merged")

    first_ids = (scan.where("node is not null").groupBy("node").agg(F.min("id").alias("first_id"))
                 .join(labels, "node", "left")
                 .select("node", "first_id", F.coalesce("merged", "node").alias("label")).checkpoint())
    components = first_ids.groupBy("label").agg(F.min("first_id").alias("component_id")).checkpoint()
    of_node = first_ids.join(components, "label").select("node", "component_id").checkpoint()
    # A text without words is alone in its component.
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (scan.select("id", "n_shingles", "node").join(of_node, "node", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def _links_between_components(members: DataFrame, labels: DataFrame, classes: DataFrame, sets: DataFrame,
                              percent: int) -> DataFrame:
    """Links, as pairs of component labels, between components that meet in a bucket."""
    labelled = members.join(labels, "node").select("key", "node", "label", "members").checkpoint()
    mixed = (labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .where("low < high").select("key").checkpoint())
    # A bucket of n blocks becomes n (n + 1) / 2 units of two blocks or of one.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = (labelled.join(mixed, "key", "left_semi")
             .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("key", "node", "label", F.least("block", "other").alias("first"),
                     F.greatest("block", "other").alias("second"),
                     F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("half")))
    full = dealt.join(classes.select("node", "bands", "coordinates"), "node").join(sets, "node")
    found = (full.repartition("key", "first", "second").sortWithinPartitions("key", "first", "second", "label")
             .mapInArrow(_search_units(percent), "src long, dst long"))
    ends = labels.withColumnRenamed("label", "end")
    return (found.join(ends.select(F.col("node").alias("src"), F.col("end").alias("a")), "src")
            .join(ends.select(F.col("node").alias("dst"), F.col("end").alias("b")), "dst")
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))
