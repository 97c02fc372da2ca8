"""Cutting character spans out of a text column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,end:bigint>>"


def replace_spans(text: Column, spans: Column, filler: str) -> Column:
    """``text`` with each span (sorted, apart, end exclusive, in characters) replaced by ``filler``."""

    def add(done: Column, span: Column) -> Column:
        kept = F.substr(text, done["next"], (span["start"] + 1 - done["next"]).cast("int"))
        return F.struct(F.concat(done["out"], kept, F.lit(filler)).alias("out"), (span["end"] + 1).cast("int").alias("next"))

    empty = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, empty, add, lambda done: F.concat(done["out"], F.substr(text, done["next"])))).otherwise(text)


def merge_spans(spans: Column) -> Column:
    """Spans sorted by start, with overlapping ones joined."""

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        return F.when(last["end"] >= span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(apart)))

    return F.aggregate(spans, F.array().cast(SPANS), add)
