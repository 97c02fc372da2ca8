"""Secrets in texts, told from widely copied examples by who owns the texts that hold them."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored

KINDS = ("assign", "access", "hex", "opaque")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_OPAQUE = re.compile(r"[A-Za-z0-9+/_-]{20,}")

_FOUND = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())]))


def looks_random(text: str) -> bool:
    """Letters and at least three digits, with 3.5 bits or more per character."""
    digits = sum(c.isdigit() for c in text)
    if digits < 3 or digits == len(text):
        return False
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) >= 3.5


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of everything that may be a secret, sorted.

    Kinds 0 to 2 are assignments to a secret-like name with a value of six or
    more characters, cloud access keys, and long hex numbers. Kind 3 is any
    other random-looking string outside of those.
    """
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), kind, m.end(), m[0]) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    opaque = [m for m in _OPAQUE.finditer(text) if looks_random(m[0])]
    found += [(m.start(), 3, m.end(), m[0]) for m in opaque if not any(start < m.end() and m.start() < end for start, _, end, _ in found)]
    return sorted(found)


def _scan(batches: Iterable[pa.RecordBatch], text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            [{"start": a, "kind": kind, "end": b, "value": int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), signed=True)} for a, kind, b, value in candidates(text or "")]
            for text in (x.as_py() for x in batch.column("record").field(text_column))
        ]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("record"), pa.array(found, _FOUND)], ["row", "record", "found"])


def find_secrets(docs: DataFrame, text_column: str = "text", repository_column: str = "doc_id", owner_column: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Find secrets in every text.

    Returns one row per row of ``docs``: record (the columns ``keep``, or all)
    and secrets, sorted by start: start and end in characters, kind (an index
    into KINDS), owners and repositories that hold the same value, and live.

    A value is live when a single owner has it, in however many repositories;
    values that several owners copy are examples. Random-looking strings of no known form are returned only when live, known forms always. A null
    text has no secrets, and a null owner or repository is one of its own.
    """
    record = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("record"))
    schema = f"row bigint, record {record.schema['record'].dataType.simpleString()}, found array<struct<start:bigint,kind:int,end:bigint,value:bigint>>"
    scanned = record.mapInArrow(lambda batches: _scan(batches, text_column), schema)
    owner, repository = (F.coalesce(F.col("record")[c].cast("string"), F.lit("")) for c in (owner_column, repository_column))
    fields = F.struct(*(F.col("record")[c].alias(c) for c in (keep if keep is not None else docs.columns)))
    scanned = stored(scanned.select("row", fields.alias("record"), F.xxhash64(owner).alias("owner"), F.xxhash64(repository).alias("repository"), "found"), "secret-candidates")

    each = scanned.where(F.size("found") > 0).select("row", "owner", "repository", F.inline("found"))
    holders = each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = stored(holders.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")), "secret-owners")
    live = F.col("owners") == 1
    judged = each.select("row", "start", "kind", "end", "value").join(spread, "value").withColumn("live", live).where("kind < 3 or live")
    secrets = F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "live")))
    #: Only texts with candidates meet the verdicts, so the others are not shuffled.
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,owners:bigint,repositories:bigint,live:boolean>>")
    suspected = scanned.where(F.size("found") > 0).select("row", "record").join(judged.groupBy("row").agg(secrets.alias("secrets")), "row", "left")
    clean = scanned.where(F.size("found") == 0).select("record", none.alias("secrets"))
    return clean.union(suspected.select("record", F.coalesce("secrets", none)))
