"""Check source folder listings for the files each run requires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    col,
    inline,
    lit,
    struct,
    substring_index,
    when,
)

from farehouse.functions.text import file_stem
from farehouse.operators.joins import lookup, union_by_name
from farehouse.sources.delivery import DATASETS


def list_folder(spark: SparkSession, folder: str, run_key: str) -> DataFrame:
    """List a drop folder's files for :func:`inventory`. Spark skips hidden and empty files, and reads no content."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            lit(run_key).alias("run_key"),
            substring_index("path", "/", -1).alias("file_name"),
            col("length").alias("size_bytes"),
            col("modificationTime").alias("modified_at"),
        )
    )


def inventory(listing: DataFrame) -> DataFrame:
    """Return each run's listed and required files with their dataset, domain and the run's ``can_load`` flag.

    Unexpected files get the domain ``unknown`` and use their file stem as the dataset name.
    """
    file_name = col("file_name")
    required_files = [
        struct(
            lit(dataset.file_name).alias("file_name"),
            lit(dataset.name).alias("dataset"),
            lit(dataset.domain).alias("domain"),
            bool_or(file_name == dataset.file_name).alias("present"),
            F.max(when(file_name == dataset.file_name, col("size_bytes"))).alias(
                "size_bytes"
            ),
        )
        for dataset in DATASETS
    ]
    runs = (
        listing.groupBy("run_key")
        .agg(array(*required_files).alias("required"))
        .withColumn("can_load", array_min("required.present"))
    )
    unexpected_files = listing.filter(
        ~file_name.isin([dataset.file_name for dataset in DATASETS])
    ).select(
        "run_key",
        file_name,
        file_stem(file_name).alias("dataset"),
        lit("unknown").alias("domain"),
        lit(True).alias("present"),
        "size_bytes",
    )
    return union_by_name(
        [
            runs.select("run_key", inline("required"), "can_load"),
            lookup(unexpected_files, runs.drop("required"), ["run_key"]),
        ]
    )
