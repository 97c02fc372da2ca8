"""Reading the raw extracts.

Columns are always bound by name and cast to the canonical types of
``emporium.schemas``, so a file whose columns come in another order, or whose
numbers arrive as text, reads the same.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.errors import AnalysisException

from emporium.schemas import RAW_SCHEMAS

# Field texts that mean "missing" in a CSV extract, besides the empty field.
NULL_TOKENS = ("NA", "NULL")


@dataclass(frozen=True)
class RawExtracts:
    """The raw extracts of one delivery, each conformed to its schema."""

    order_headers: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    category_translation: DataFrame
    geolocation: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        """The extracts that are present, by table name."""
        out = {f.name: getattr(self, f.name) for f in fields(self)}
        return {name: df for name, df in out.items() if df is not None}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the schema's types."""
    present = {c.strip().lstrip("﻿"): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"extract lacks columns {missing}; it has {sorted(present)}")
    return df.select(*[F.col(f"`{present[f.name]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_extract(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract stored at ``path`` in ``fmt`` ("parquet" or "csv")."""
    schema = RAW_SCHEMAS[name]
    if fmt == "csv":
        return read_csv_extract(spark, path, schema)
    return conform(spark.read.format(fmt).load(path), schema)


class _LazyExtracts(RawExtracts):
    """Extracts opened on first use, so a job touching two tables reads two."""

    def __init__(self, spark: SparkSession, raw_dir: str, fmt: str):
        object.__setattr__(self, "_spark", spark)
        object.__setattr__(self, "_dir", raw_dir.rstrip("/"))
        object.__setattr__(self, "_fmt", fmt)
        object.__setattr__(self, "_open", {})

    def __getattribute__(self, name: str):
        if name in RAW_SCHEMAS:
            opened = object.__getattribute__(self, "_open")
            if name not in opened:
                spark = object.__getattribute__(self, "_spark")
                fmt = object.__getattribute__(self, "_fmt")
                path = f"{object.__getattribute__(self, '_dir')}/{name}.{fmt}"
                try:
                    opened[name] = read_extract(spark, path, name, fmt)
                except AnalysisException:
                    if name != "geolocation":
                        raise
                    opened[name] = None
            return opened[name]
        return object.__getattribute__(self, name)

    def __repr__(self) -> str:
        return f"RawExtracts({object.__getattribute__(self, '_dir')!r})"


def read_extracts(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> RawExtracts:
    """The extracts under ``raw_dir/<name>.<fmt>``, each opened when first used.

    geolocation is optional: where its file is missing it reads as None.
    """
    return _LazyExtracts(spark, raw_dir, fmt)


def read_csv_extract(spark: SparkSession, path: str, schema: StructType, line_sep: str | None = None) -> DataFrame:
    """Read a headered CSV extract (a file or a folder of files).

    ``line_sep`` names the record separator. Left unset, it is taken from the
    end of a header line, so line breaks inside quoted text are kept exactly.

    Quoted fields may hold commas, doubled quotes and CR/LF line breaks
    (``multiLine``: each file is then read by one task, so large extracts
    should arrive as several files). Everything is read as text first, so
    zip prefixes keep their leading zeros; empty fields and the NULL_TOKENS
    become null; then columns are bound by header name and cast. Malformed
    records fail the read.
    """
    if line_sep is None:
        header = spark.read.option("lineSep", "\n").text(path).first()
        line_sep = "\r\n" if header and header[0].endswith("\r") else "\n"
    reader = spark.read.option("lineSep", line_sep)
    text = (
        reader.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cleaned = text.select(
        *[
            F.when(F.col(f"`{c}`").isin(*NULL_TOKENS) | (F.col(f"`{c}`") == ""), F.lit(None).cast(StringType()))
            .otherwise(F.col(f"`{c}`"))
            .alias(c)
            for c in text.columns
        ]
    )
    return conform(cleaned, schema)


def read_csv_extracts(spark: SparkSession, csv_dir: str, line_sep: str | None = None) -> RawExtracts:
    """Read every extract from ``csv_dir/<name>.csv``; geolocation is optional."""
    tables: dict[str, DataFrame | None] = {}
    for name, schema in RAW_SCHEMAS.items():
        try:
            tables[name] = read_csv_extract(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema, line_sep)
        except AnalysisException:
            if name != "geolocation":
                raise
            tables[name] = None
    return RawExtracts(**tables)
