"""Size-limited sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows whose hash starts with its prefix. Only buckets over the byte limit are split,
on the next bit, so shards within the limit stay stable as the corpus grows. A bucket's id is its
prefix with a leading 1 bit: the root is 1, and bucket n splits into 2n and 2n + 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from farehouse.llm.text import null_to_empty
from farehouse.operators.joins import union_by_name
from farehouse.operators.reuse import is_scan, materialise

SHARD_BYTES = 64 << 20
BITS_PER_PASS = 8
MAX_BROADCAST_SHARDS = 4_000_000

# An address is the id hash followed by a hash of the row's position, which salts rows with duplicate ids.
_ID_BITS = 32
_POSITION_BITS = 30
_BITS = _ID_BITS + _POSITION_BITS


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus stored as one Parquet file per shard under ``shards``, with shard metadata under ``directory``."""

    spark: SparkSession
    folder: str

    def write(self, docs_df: DataFrame, max_bytes: int = SHARD_BYTES) -> None:
        """Write ``docs_df`` to shards of at most ``max_bytes`` of UTF-8 text. Fails if the corpus exists.

        A text over the limit gets its own shard. Null or empty text counts as one byte. Rows with the same
        id, including null, are co-located if they fit in one shard and are split normally otherwise.
        All columns are preserved except an existing ``shard``. Empty input produces one empty shard.
        """
        # Row positions must be stable between the sizing pass and the write.
        docs_df = (docs_df if is_scan(docs_df) else materialise(docs_df)).drop("shard")
        position_hash = shiftrightunsigned(
            xxhash64(monotonically_increasing_id()), 64 - _POSITION_BITS
        )
        hashed_df = docs_df.select(
            shiftleft(_id_bucket(col("doc_id")), _POSITION_BITS)
            .bitwiseOR(position_hash)
            .alias("address"),
            text_bytes().alias("n_bytes"),
            struct("*").alias("row"),
        )
        _build_shard_directory(
            materialise(hashed_df.drop("row")), max_bytes
        ).write.parquet(f"{self.folder}/directory")
        shards_df = self.directory().select("shard")
        summary_df = self.directory().agg(
            count("*"), collect_set("depth"), F.sum("n_docs")
        )
        num_shards, depths, num_docs = summary_df.first()
        # Exactly one prefix per row is in the directory, and uniform hashing leaves only a few depths to check.
        prefixes = array(*(_bucket(depth) for depth in sorted(depths)))
        sharded_df = hashed_df.select("row", explode(prefixes).alias("shard"))
        sharded_df = sharded_df.join(
            broadcast(shards_df) if num_shards <= MAX_BROADCAST_SHARDS else shards_df,
            "shard",
        )
        writer = (
            sharded_df.repartition("shard")
            .select("row.*", "shard")
            .write.option("compression", "zstd")
        )
        # A partitioned write of empty input produces no data files, which would lose the schema.
        writer.parquet(
            f"{self.folder}/shards", partitionBy="shard" if num_docs else None
        )

    def directory(self) -> DataFrame:
        """Return each ``shard``, its ``depth``-bit ``prefix``, ``n_docs`` and ``n_bytes``. Shards cover all hashes."""
        return self.spark.read.parquet(f"{self.folder}/directory")

    def read(self) -> DataFrame:
        """Read the documents with their ``shard`` column."""
        return self.spark.read.parquet(f"{self.folder}/shards").withColumn(
            "shard", col("shard").cast("long")
        )

    def lookup(self, doc_id: int | None) -> DataFrame:
        """Return the rows matching ``doc_id``, pruning shards that cannot contain it."""
        hash_bits = substring(F.bin(_id_bucket(lit(doc_id))), 2, _ID_BITS)
        candidates_df = self.directory().filter(
            hash_bits.startswith(col("prefix")) | col("prefix").startswith(hash_bits)
        )
        shard_ids = [row.shard for row in candidates_df.collect()]
        return self.read().filter(
            col("shard").isin(shard_ids) & col("doc_id").eqNullSafe(doc_id)
        )


def text_bytes() -> Column:
    """Return the size counted towards the shard limit: the byte length of ``text``, with a minimum of 1."""
    return greatest(octet_length(null_to_empty("text")), lit(1)).cast("long")


def _id_bucket(doc_id: Column) -> Column:
    return shiftrightunsigned(xxhash64(doc_id.cast("long")), 64 - _ID_BITS).bitwiseOR(
        1 << _ID_BITS
    )


def _bucket(depth: int) -> Column:
    return shiftright("address", _BITS - depth)


def _build_shard_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Build the shard directory. Each pass aggregates sizes for the next few levels, under oversized buckets only."""
    agg_exprs = [F.sum(name).alias(name) for name in ("n_docs", "n_bytes")]
    agg_exprs += [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    pending_df = sizes.withColumns(
        {"n_docs": lit(1), "lowest": col("address"), "highest": col("address")}
    )
    pass_dfs = []
    for min_depth in range(0, _BITS + 1, BITS_PER_PASS):
        max_depth = min(min_depth + BITS_PER_PASS - 1, _BITS)
        deepest_buckets_df = pending_df.groupBy(_bucket(max_depth).alias("cell")).agg(
            *agg_exprs
        )
        ancestors = explode(
            array(
                *(
                    shiftright("cell", shift)
                    for shift in range(max_depth - min_depth + 1)
                )
            )
        )
        buckets_df = (
            deepest_buckets_df.withColumn("shard", ancestors)
            .groupBy("shard")
            .agg(*agg_exprs)
        )
        should_split = (col("n_bytes") > max_bytes) & (col("lowest") < col("highest"))
        pass_dfs.append(materialise(buckets_df.withColumn("splits", should_split)))
        frontier_df = pass_dfs[-1].filter(
            col("splits") & (col("shard") >= 1 << max_depth)
        )
        if frontier_df.isEmpty():
            break
        pending_df = materialise(
            pending_df.join(
                frontier_df.select("shard"),
                _bucket(max_depth) == col("shard"),
                "left_semi",
            )
        )
    bucket_stats_df = union_by_name(pass_dfs)
    children_df = bucket_stats_df.filter("splits").selectExpr(
        "explode(array(2 * shard, 2 * shard + 1)) AS shard"
    )
    root_df = sizes.sparkSession.sql("SELECT 1L AS shard")
    leaves_df = (
        root_df.union(children_df)
        .join(bucket_stats_df, "shard", "left")
        .filter("splits IS NOT TRUE")
        .fillna(0)
    )
    prefix = substring(F.bin("shard"), 2, _BITS)
    return leaves_df.select(
        "shard",
        prefix.alias("prefix"),
        length(prefix).alias("depth"),
        "n_docs",
        "n_bytes",
    )
