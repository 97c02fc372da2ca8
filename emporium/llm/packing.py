"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import stored
from emporium.llm.texts import slices
from emporium.llm.token_ids import shared_encoder

RANK_ROWS = 1_000_000
#: Text encoded at a time and words remembered, so that a worker stays near 300 MB.
ENCODED_BYTES, WORDS_KEPT = 1 << 20, 250_000


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Shortest-pack-first: how many sequences get which lengths.

    Lengths are placed longest first, each into the packs with the most room;
    all packs of one pattern that take the same length stay one pattern.
    Returns (number of sequences, lengths in order) per pattern.
    """
    packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # by room left; a pattern is a chain (last length, rest)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted((r for r in packs if r >= length), reverse=True):
            while left and packs[room]:
                number, pattern = packs[room].pop()
                taken = min(number, left)
                if taken < number:
                    packs[room].append((number - taken, pattern))
                packs[room - length].append((taken, (length, pattern)))
                left -= taken
            if not packs[room]:
                del packs[room]
        while left:  # new packs hold as many of this length as fit
            each = min(capacity // length, left)
            number = left // each
            pattern: tuple = ()
            for _ in range(each):
                pattern = (length, pattern)
            packs[capacity - each * length].append((number, pattern))
            left -= number * each
    out = []
    for room in sorted(packs):
        for number, pattern in packs[room]:
            lengths = []
            while pattern:
                lengths.append(pattern[0])
                pattern = pattern[1]
            out.append((number, lengths[::-1]))
    return out


class Slots:
    """For each length, which ranks of its pieces go to which sequence and offset."""

    def __init__(self, patterns: list[tuple[int, list[int]]]):
        rows, given, sequence = [], defaultdict(int), 0
        for number, lengths in patterns:
            offset = 0
            for length in lengths:
                rows.append((length, given[length], sequence, offset))
                given[length] += number
                offset += length
            sequence += number
        rows.sort()
        self.length, self.rank, self.sequence, self.offset = np.array(rows, dtype=np.int64).reshape(-1, 4).T
        self.keys = (self.length << 44) + self.rank

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, (lengths << 44) + ranks, side="right") - 1
        return self.sequence[at] + ranks - self.rank[at], self.offset[at]


def _pieces(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(tokenizer, WORDS_KEPT)
    for batch in batches:
        for part, texts in slices(batch, batch.column("text"), ENCODED_BYTES):
            ids, bounds = encoder.encode(texts, end_id)
            sizes = np.diff(bounds)
            parts = -(-sizes // capacity)
            document = np.repeat(np.arange(len(sizes)), parts)
            start = capacity * (np.arange(len(document)) - np.repeat(np.cumsum(parts) - parts, parts))
            length = np.minimum(capacity, sizes[document] - start)
            at = bounds[document] + start
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            columns = [part.column("doc_id").take(pa.array(document)), *map(pa.array, (start, length, np.array(sums, dtype=np.int64), sizes[document]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])


def _place(batches: Iterable[pa.RecordBatch], slots: Slots) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sequence, offset = slots.place(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON of a tokenizer that drops white space. A document
    is its ids and then ``end_id``; a null or empty text is ``end_id`` alone. It
    is cut after every ``capacity`` ids. Returns one row per piece: doc_id,
    start, length, ids_crc32 (of the little-endian 32-bit ids), doc_tokens,
    sequence_id (from 0, without gaps) and offset in the sequence.

    Only the number of pieces of each length, at most ``capacity`` rows, goes
    to the driver. Pieces of a length are ranked in parallel over hash buckets,
    so repeated rows and very common lengths are spread over many tasks.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    pieces = stored(texts.mapInArrow(lambda batches: _pieces(batches, tokenizer, end_id, capacity), schema), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots = docs.sparkSession.sparkContext.broadcast(Slots(pack_histogram(counts, capacity)))

    buckets = max(64, sum(counts.values()) // RANK_ROWS)
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")
    bases = stored(sizes.select("length", "bucket", before.alias("before")), "rank-bases")
    row = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = dealt.withColumn("row", row).join(bases, ["length", "bucket"])
    ranked = ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("row") + F.col("before")).alias("rank"))
    return ranked.mapInArrow(lambda batches: _place(batches, slots.value), f"{schema}, sequence_id bigint, offset bigint")
