"""Bucketed Parquet storage for shuffle-free joins and aggregations on the bucket key."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from farehouse.sources.files import FileSystem


@dataclass(frozen=True)
class BucketSpec:
    """A table layout that hashes rows on ``column`` into ``count`` buckets.

    Spark tracks bucketing metadata only in its catalog, so each read and write temporarily registers an
    external table in the current database. This requires permission to create tables in that database.
    """

    column: str
    count: int

    def write(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write bucketed Parquet files to a new directory at ``path``."""
        with _temp_table_name(spark) as name:
            writer.bucketBy(self.count, self.column).saveAsTable(
                name, format="parquet", path=FileSystem(spark).uri(path)
            )

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read a bucketed directory created by :meth:`write`."""
        with _temp_table_name(spark) as name:
            layout_ddl = f"USING parquet CLUSTERED BY (`{self.column}`) INTO {self.count} BUCKETS"
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) {layout_ddl} LOCATION :path",
                {"path": FileSystem(spark).uri(path)},
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its data files intact."""
    name = f"farehouse_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
