"""Definitions and readers for a delivery: the four source datasets ingested by one refresh."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from farehouse.errors import MissingInputError
from farehouse.session import configure
from farehouse.sources.files import FileSystem


class Dataset(NamedTuple):
    """A source dataset, with its delivery file name and its table name in a data directory."""

    name: str
    domain: str
    file_name: str
    table_name: str


# Required source datasets.
DATASETS = (
    Dataset("airport_reference", "reference", "airports.parquet", "airports"),
    Dataset("provider", "reference", "provider.parquet", "providers"),
    Dataset("booking", "fact", "booking_10k.parquet", "flight_bookings"),
    Dataset("search", "fact", "search_500k.parquet", "flight_searches"),
)

# Expected fact file schemas. Batch jobs infer the schema from the files; streaming jobs need it up front.
BOOKING_SCHEMA = """
    id STRING, request_id STRING, provider_id BIGINT, origin STRING, destination STRING,
    departure_date STRING, return_date STRING, is_one_way BIGINT, currency STRING, total DOUBLE,
    created_at BIGINT, updated_at BIGINT, status_code BIGINT
"""
SEARCH_SCHEMA = """
    environment STRING, origin STRING, destination STRING, departure_date STRING, return_date STRING,
    direction_type STRING, locale STRING, market STRING, selected_currency STRING, request_id STRING,
    session_id STRING, user_id STRING, created_at BIGINT,
    passenger_types STRUCT<adult: BIGINT, child: BIGINT, infant: BIGINT>,
    price_detay STRUCT<cheapest_price: DOUBLE, flight_count: BIGINT, currency: STRING>
"""


class Delivery:
    """A set of source Parquet files or directories, keyed by dataset name."""

    def __init__(self, spark: SparkSession, paths: Mapping[str, str]):
        self.spark = configure(spark)
        self.paths = dict(paths)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_files(cls, spark: SparkSession, drop_dir: str) -> Delivery:
        """Create a delivery from a drop directory that uses the original delivery file names."""
        return cls(
            spark,
            {dataset.name: f"{drop_dir}/{dataset.file_name}" for dataset in DATASETS},
        )

    @classmethod
    def first(cls, spark: SparkSession, data_dir: str) -> Delivery:
        """Create the initial delivery from the tables in a data directory."""
        return cls(
            spark,
            {
                dataset.name: table_path(data_dir, dataset.table_name)
                for dataset in DATASETS
            },
        )

    @classmethod
    def following(cls, spark: SparkSession, data_dir: str) -> Delivery:
        """Create the next delivery from the ``_next`` fact tables, reusing the provider and airport tables."""
        fact_datasets = [dataset for dataset in DATASETS if dataset.domain == "fact"]
        next_paths = {
            dataset.name: table_path(data_dir, f"{dataset.table_name}_next")
            for dataset in fact_datasets
        }
        return cls(spark, cls.first(spark, data_dir).paths | next_paths)

    def require_complete(self) -> None:
        """Validate that all sources exist, raising a single error that lists any missing ones."""
        fs = FileSystem(self.spark)
        missing = [
            f"{dataset.name} ({self.paths.get(dataset.name, 'no location given')})"
            for dataset in DATASETS
            if dataset.name not in self.paths or not fs.exists(self.paths[dataset.name])
        ]
        if missing:
            raise MissingInputError("missing sources: " + ", ".join(missing))

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset, merging the schemas of all its files."""
        if dataset not in self._frames:
            self._frames[dataset] = self.spark.read.parquet(
                self.paths[dataset], mergeSchema=True
            )
        return self._frames[dataset]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def iter_leaf_fields(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and type of each leaf field in schema order, recursing into structs."""
    for field in schema:
        path = (*prefix, field.name)
        if isinstance(field.dataType, StructType):
            yield from iter_leaf_fields(field.dataType, path)
        else:
            yield path, field.dataType
