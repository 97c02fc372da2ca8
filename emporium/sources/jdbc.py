"""Warehouse tables in a relational database over JDBC.

For teams whose reporting tools read the warehouse from a database rather
than from Parquet. Writes run one JDBC connection per partition
(``num_partitions`` caps them) in batches of ``batch_size`` rows; a refresh
truncates and refills each table so its definition, grants and indexes stay.
Reads split a table on a numeric column into ``num_partitions`` ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.warehouse import Warehouse
from emporium.schemas import WAREHOUSE_SCHEMAS


def write_table_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Append (or, with mode="overwrite", truncate and refill) one table by column name."""
    schema = WAREHOUSE_SCHEMAS.get(table)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=properties or {})


def refresh_warehouse_jdbc(
    wh: Warehouse,
    url: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Replace the contents of the seven database tables, table by table.

    Unlike the snapshot store this is not atomic across tables: a database
    that needs that should load into staging tables and swap them.
    """
    for name, df in wh.tables().items():
        write_table_jdbc(df, url, name, "overwrite", properties, batch_size, num_partitions)


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read chosen columns of a database table, split on ``partition_column`` when given."""
    if partition_column is not None:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties or {},
        )
    else:
        df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select(*columns) if columns else df
