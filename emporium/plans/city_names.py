"""One spelling for every city, whatever case, accents or blanks its rows were sent with."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.operators.joins import broadcast_if_small


def plain_name(city: str) -> str:
    """The name in lower case without accents: combining marks are dropped after canonical decomposition."""
    return "".join(c for c in unicodedata.normalize("NFD", city.lower()) if not unicodedata.category(c).startswith("M"))


def _names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each spelling its tidied form, with single inner blanks, and the plain name of its city."""
    for batch in batches:
        tidy = batch["city"].map(lambda city: " ".join(city.split()))
        yield batch.assign(tidy=tidy, name=tidy.map(plain_name))


def standard_city_names(places: list[DataFrame]) -> DataFrame:
    """Give all spellings of a city the most frequent one; ``places`` are tables with state and city.

    Two spellings name one city if their states are equal (null equals null) and
    their plain names are. Frequencies are those of tidied spellings over all
    rows, copies included; ties go to the first in code-point order. Returns one
    row per distinct state and non-null city: occurrences and standard_city.

    Rows are counted per spelling first, so only distinct spellings are
    normalised and a large city is a handful of rows.
    """
    rows = reduce(DataFrame.unionByName, [place.select("state", "city") for place in places]).where(F.col("city").isNotNull())
    spellings = rows.groupBy("state", "city").agg(F.count(F.lit(1)).alias("occurrences"))
    named = spellings.mapInPandas(_names, "state string, city string, occurrences bigint, tidy string, name string")
    counted = named.withColumn("times", F.sum("occurrences").over(Window.partitionBy("state", "name", "tidy")))
    best = F.first("tidy").over(Window.partitionBy("state", "name").orderBy(F.desc("times"), F.asc("tidy")))
    return counted.select("state", "city", "occurrences", best.alias("standard_city"))


def with_standard_city(table: DataFrame, city: str, state: str, names: DataFrame) -> DataFrame:
    """``table`` with its city column in standard spelling; other columns, repeated rows and null cities stay as they are."""
    lookup = broadcast_if_small(names.select(F.col("state").alias("_state"), F.col("city").alias("_city"), "standard_city"))
    found = table.join(lookup, (table[city] == lookup["_city"]) & table[state].eqNullSafe(lookup["_state"]), "left")
    return found.select(*[F.col("standard_city").alias(c) if c == city else table[c] for c in table.columns])
