"""Near-duplicate documents: MinHash sketches, banding, and exact checks of the links found.

A document is the set of its word shingles. Documents are linked when the
Jaccard similarity of their sets reaches a threshold, and groups are the
connected components of the links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import components
from emporium.llm.storage import stored
from emporium.llm.texts import SPACED, mix, shingles, slices, split_words

BANDS, BAND_WIDTH = 32, 5
_EMPTY = np.uint64(2**64 - 1)


def sketch(values: np.ndarray, owners: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Fast similarity sketches of several sets: ``size`` coordinates each.

    In round i every element is hashed to one coordinate, where the smallest
    (round, hash) stays; after ``size`` rounds, round size + j offers all
    elements to coordinate j. A set leaves as soon as all its coordinates are
    filled, which a large set reaches after one or two rounds. Two sets agree
    in a coordinate with a probability equal to their Jaccard similarity.
    """
    best = np.full(n_sets * size, _EMPTY, dtype=np.uint64)
    for i in range(2 * size):
        if not len(values):
            break
        h = mix(values + np.uint64((i + 1) * 0xD1342543DE82EF95 % 2**64))
        place = ((h >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24) if i < size else np.uint64(i - size)
        np.minimum.at(best, owners * size + np.asarray(place, dtype=np.int64), (h & np.uint64(2**40 - 1)) | np.uint64(i << 40))
        unfilled = (best.reshape(n_sets, size) == _EMPTY).any(axis=1)[owners]
        values, owners = values[unfilled], owners[unfilled]
    return best.reshape(n_sets, size)


def band_keys(sketches: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit key per band of ``width`` neighbouring coordinates."""
    n, size = sketches.shape
    keys = np.broadcast_to(np.arange(size // width, dtype=np.uint64), (n, size // width)).copy()
    for i in range(width):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + sketches[:, i::width][:, : size // width])
    return keys


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow array of bigint lists from their joined values and their lengths."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _shingle_sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for part, texts in slices(batch, batch.column("text")):
            words = split_words(texts, SPACED)
            hashes = words.hashes()
            yield part.column("id"), [shingles(hashes[a:b], width) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())


def _signatures(batches: Iterable[pa.RecordBatch], width: int, bands: int, band_width: int) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingle_sets(batches, width):
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        keys = band_keys(sketch(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets), bands * band_width), band_width)
        yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), _digests(sets), lists(keys.ravel(), np.full(len(sets), bands))], ["id", "n_shingles", "digest", "bands"])


def _sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for _, sets in _shingle_sets(batches, width):
        yield pa.RecordBatch.from_arrays([_digests(sets), lists(np.concatenate(sets), np.array([len(s) for s in sets]))], ["node", "shingles"])


def _similar(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size_a + size_b - shared)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    left, right = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(left, "a").join(right, "b").where(_similar(shared, F.size("set_a"), F.size("set_b"), percent)).select("a", "b")


def _pair(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _remaining_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that can still be similar, from an exact prefix filter.

    ``members`` has node and component. With shingles ordered from rare to
    common, two sets as similar as asked share a shingle in the first
    (100 - percent) % of each, and from the first one they share on, both must
    have enough shingles left. Inside a group of variants of one text the rare
    shingles are each variant's own edits, so the filter leaves few pairs.
    For each shingle, members of its commonest component are paired with the
    others only, never with each other.
    """
    tokens = stored(members.join(sets, "node").select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("token")), "tokens")
    shared = stored(tokens.groupBy("token").agg(F.count("*").alias("documents")).where("documents > 1"), "shared-tokens")
    common = tokens.join(shared, "token")
    n = F.col("n")
    ordered = common.groupBy("node", "component", "n").agg(F.sort_array(F.collect_list(F.struct("documents", "token"))).alias("entries"))
    #: Shingles that no other member has would come first; they only move the others back.
    placed = ordered.select("node", "component", "n", (n - F.size("entries")).alias("own"), F.posexplode("entries").alias("i", "entry"))
    placed = placed.select("node", "component", "n", "entry.token", (F.col("i") + F.col("own")).alias("place"))
    prefix = stored(placed.where(100 * F.col("place") <= (100 - percent) * n), "prefixes")
    largest = prefix.groupBy("token", "component").count().groupBy("token").agg(F.max_by("component", "count").alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    minor = prefix.join(largest, "token").where("component != largest").select("token", *[F.col(c).alias(f"{c}_2") for c in ("node", "component", "n", "place")])
    left = F.least(n - F.col("place"), F.col("n_2") - F.col("place_2"))
    pairs = prefix.join(minor, "token").where(F.col("component") != F.col("component_2")).where(_similar(left, n, F.col("n_2"), percent))
    return pairs.select(*_pair(F.col("node"), F.col("node_2"))).distinct()


def similar_groups(nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Components of the links between shingle sets that reach the similarity.

    ``nodes`` has node, n_shingles and bands, one row per distinct set;
    ``sets_of`` gives (node, shingles) for a table of nodes. Of each band's
    bucket, every member is checked against the member that meets the most
    others, which in a group of edited copies is close to the original. Buckets
    that still hold several groups then go through an exact prefix filter, so
    no pair of a bucket is left out, and the pairs of one large group of copies
    are never listed. Returns node, component for nodes with links.
    """
    keys = nodes.select("node", "n_shingles", F.explode("bands").alias("key"))
    buckets = stored(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = stored(keys.join(buckets, "key"), "members")
    central = stored(members.groupBy("node").agg(F.sum("size").alias("met")), "centrality")
    most = F.max(F.struct("met", "node", "n_shingles")).alias("hub")
    hubs = stored(members.join(central, "node").groupBy("key").agg(most).select("key", F.col("hub.node").alias("hub"), F.col("hub.n_shingles").alias("hub_n")), "hubs")
    n, m = F.col("n_shingles"), F.col("hub_n")
    stars = members.join(hubs, "key").where("node != hub").where(100 * F.least(n, m) >= percent * F.greatest(n, m))
    stars = stored(stars.select(*_pair(F.col("node"), F.col("hub"))).distinct(), "star-pairs")

    sets = stored(sets_of(members.select("node").distinct()), "sets")
    links = stored(verified(stars, sets, percent), "star-links")
    grouped = stored(components(links), "star-groups")
    labelled = members.where("size > 2").select("key", "node").join(grouped, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    unsettled = stored(labelled.join(mixed, "key").select("node", "component").distinct(), "unsettled")
    more = verified(stored(_remaining_pairs(unsettled, sets, percent), "remaining-pairs"), sets, percent)
    return components(links.union(more))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    Returns one row per row of ``docs``: id, n_shingles, component (the
    smallest id of the group). Words end at ASCII white space, A-Z count as a-z.
    A text of fewer words than a shingle is one shingle; an empty or null text
    has none and stays alone, with its own id as component. Repeated ids and
    null ids are rows like any other.

    Equal sets are one node from the start. Sketches of 32 bands of 5
    coordinates miss a pair of similarity 0.85 once in 10^8, one of 0.8 once
    in 3 * 10^5; ``similar_groups`` checks all others on the full sets.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    signatures = stored(
        texts.mapInArrow(lambda batches: _signatures(batches, shingle_words, BANDS, BAND_WIDTH), "id bigint, n_shingles bigint, digest binary, bands array<bigint>"),
        "signatures",
    )
    nodes = signatures.where("n_shingles > 0").select(F.col("digest").alias("node"), "n_shingles", "bands").dropDuplicates(["node"])

    def sets_of(wanted: DataFrame) -> DataFrame:
        holders = signatures.groupBy(F.col("digest").alias("node")).agg(F.min("id").alias("holder")).join(wanted, "node", "left_semi")
        held = texts.join(holders.select("holder").distinct(), F.col("id").eqNullSafe(F.col("holder")), "left_semi")
        found = held.mapInArrow(lambda batches: _sets(batches, shingle_words), "node binary, shingles array<bigint>")
        return found.dropDuplicates(["node"])

    groups = similar_groups(nodes, sets_of, percent).withColumnRenamed("node", "digest")

    rows = stored(signatures.drop("bands").join(groups, "digest", "left").withColumn("component", F.coalesce("component", "digest")), "grouped")
    smallest = stored(rows.groupBy("component").agg(F.min("id").alias("smallest")), "smallest")
    return rows.join(smallest, "component").select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component"))
