"""Database tables over JDBC.

Reads can be split into parallel slices on a numeric column; writes take any
save mode; a typed load recreates the table with declared column types.
Connection details are arguments, never constants.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    """JDBC URL, driver class and properties such as user and password."""

    url: str
    driver: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.driver:
            opts["driver"] = self.driver
        return opts


def slice_options(
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int | None = None,
) -> dict[str, str]:
    """Reader options that split a table read into ``num_partitions`` slices of ``column``.

    The bounds only decide the slice width; rows outside them are still read
    (by the first and last slice).
    """
    opts: dict[str, str] = {}
    if column is not None:
        if None in (lower, upper, num_partitions):
            raise ValueError("a slicing column needs lower, upper and num_partitions")
        opts.update(
            partitionColumn=column, lowerBound=str(lower), upperBound=str(upper), numPartitions=str(num_partitions)
        )
    elif num_partitions is not None:
        opts["numPartitions"] = str(num_partitions)
    if fetch_size is not None:
        opts["fetchsize"] = str(fetch_size)
    return opts


def read_jdbc_table(spark: SparkSession, conn: Connection, table: str, **slicing) -> DataFrame:
    """A whole database table, read in parallel slices when asked (see ``slice_options``)."""
    return spark.read.format("jdbc").options(**conn.options(), dbtable=table, **slice_options(**slicing)).load()


def read_jdbc_query(spark: SparkSession, conn: Connection, query: str, fetch_size: int | None = None) -> DataFrame:
    """The rows of ``query`` run inside the database."""
    return spark.read.format("jdbc").options(**conn.options(), query=query, **slice_options(fetch_size=fetch_size)).load()


def write_jdbc_table(df: DataFrame, conn: Connection, table: str, mode: str = "overwrite") -> None:
    """Write ``df`` to ``table`` with save mode ``mode`` (overwrite by default)."""
    df.write.format("jdbc").options(**conn.options(), dbtable=table).mode(mode).save()


def column_types_option(types: Mapping[str, str]) -> str:
    """The ``createTableColumnTypes`` value for declared column types."""
    return ", ".join(f"{name} {sqltype}" for name, sqltype in types.items())


def load_typed_table(df: DataFrame, conn: Connection, table: str, types: Mapping[str, str]) -> None:
    """Drop and recreate ``table`` with the declared ``types``, then insert every row."""
    (
        df.write.format("jdbc")
        .options(**conn.options(), dbtable=table, createTableColumnTypes=column_types_option(types))
        .option("truncate", "false")
        .mode("overwrite")
        .save()
    )
