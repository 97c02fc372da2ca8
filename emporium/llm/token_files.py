"""Token ids of a corpus as binary shard files, grammar-compressed and readable document by document.

A shard file holds, all little-endian: the magic bytes, five 64-bit counts
(documents, symbols, rules, first rule symbol, ids), then per document its id
and whether it has one, per document bound the symbols and the ids before it
(64-bit), the rules (two 32-bit symbols each), their expansion lengths
(32-bit), and the symbols (32-bit).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.repair import Grammar, compress
from emporium.llm.storage import read_file, stored, write_new_file
from emporium.llm.texts import slices
from emporium.llm.token_ids import shared_encoder

MAGIC = b"EMPTOK1\n"
SHARD_IDS = 2_000_000


def shard_bytes(doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, first_rule: int) -> list[bytes]:
    symbols, symbol_bounds, rules = compress(ids, bounds[1:], first_rule)
    lengths = Grammar(rules, first_rule).lengths.astype("<u4")
    counts = np.array([len(doc_ids), len(symbols), len(rules), first_rule, len(ids)], dtype="<i8")
    names = doc_ids.fill_null(0).to_numpy().astype("<i8")
    named = doc_ids.is_valid().to_numpy(zero_copy_only=False).astype("<i8")
    return [MAGIC, *(a.tobytes() for a in (counts, names, named, symbol_bounds.astype("<i8"), bounds.astype("<i8"), rules, lengths, symbols))]


class Shard:
    """A shard file in memory; ``document(i)`` decodes one document without the others."""

    def __init__(self, data: bytes):
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a token shard file")
        n, n_symbols, n_rules, first_rule, self.n_ids = np.frombuffer(data, "<i8", 5, len(MAGIC)).tolist()
        at = len(MAGIC) + 40

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, count, at)
            at += out.nbytes
            return out

        self.names, self.named = take("<i8", n), take("<i8", n)
        self.symbol_bounds, self.bounds = take("<i8", n + 1), take("<i8", n + 1)
        rules = take("<u4", 2 * n_rules).reshape(-1, 2)
        self.rule_lengths, self.symbols = take("<u4", n_rules), take("<u4", n_symbols)
        self.grammar = Grammar(rules, first_rule)

    def document(self, i: int) -> np.ndarray:
        return self.grammar.expand(self.symbols[self.symbol_bounds[i] : self.symbol_bounds[i + 1]])

    def all_ids(self) -> np.ndarray:
        return self.grammar.expand(self.symbols)


def _write(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, folder: str) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder(tokenizer)
    first_rule = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
    before = low = None
    written = 0

    def shard() -> pa.RecordBatch:
        nonlocal written
        names = pa.concat_arrays([names for names, _, _ in held])
        ids = np.concatenate([ids for _, ids, _ in held])
        bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for _, _, b in held]))])
        name = write_new_file(folder, ".tok", *shard_bytes(names, ids, bounds, first_rule))
        row = {"file": name, "part": before, "low": low, "before": written, "ids": len(ids)}
        written += len(ids)
        held.clear()
        return pa.RecordBatch.from_pylist([row], schema=_SHARDS)

    for batch in batches:
        for part, texts in slices(batch, batch.column("text")):
            names = part.column("doc_id")
            if before is None:
                before, low = uuid.uuid4().hex, names[0].as_py()
            held.append((names, *encoder.encode(texts, end_id)))
            if sum(len(ids) for _, ids, _ in held) >= SHARD_IDS:
                yield shard()
    if held:
        yield shard()


_SHARDS = pa.schema([("file", pa.string()), ("part", pa.string()), ("low", pa.int64()), ("before", pa.int64()), ("ids", pa.int64())])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, str]:
    """Write the ids of all documents, in ascending order of document id, as shard files in ``folder``.

    Each document is the ids of its whole text and then ``end_id``; a null or
    empty text is ``end_id`` alone. Rows with a null id come first and repeated
    ids stay next to each other. Returns the table of shards (file, start: the
    ids before it in the whole corpus, ids) and the folder.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "file string, part string, low bigint, before bigint, ids bigint"
    shards = stored(ordered.mapInArrow(lambda batches: _write(batches, tokenizer, end_id, folder), schema), "shards")
    #: One row per task that wrote: their totals give the ids before each task's first shard.
    parts = shards.groupBy("part").agg(F.min("low").alias("low"), F.sum("ids").alias("part_ids"))
    earlier = F.sum("part_ids").over(Window.orderBy(F.col("low").asc_nulls_first())) - F.col("part_ids")
    starts = parts.select("part", earlier.alias("earlier"))
    return shards.join(starts, "part").select("file", (F.col("earlier") + F.col("before")).alias("start"), "ids"), folder


def _read(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = Shard(read_file(folder, row["file"]))
            ids, bounds = shard.all_ids(), shard.bounds
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            columns = [pa.array(shard.names, mask=shard.named == 0), pa.array(row["start"] + bounds[:-1]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """Decode all shards. Returns per document doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    #: Shards are rows of a few bytes here, which Spark would join into one task unless told their number.
    spread = shards.repartition(max(1, shards.count()), "file")
    return spread.mapInArrow(lambda batches: _read(batches, folder), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
