"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256. Each batch is reduced to one row per
digest and sort-merge anti-joined with the index, and the new digests are appended. Only the batch's
digests are shuffled. The texts and the index are never shuffled, regardless of index size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from farehouse.llm.tables import compute_group_sizes, salted_join, kept_rows, row_key
from farehouse.llm.text import ascii_lower, null_to_empty
from farehouse.operators.reuse import materialise
from farehouse.operators.skew import get_shuffle_partitions
from farehouse.sources.files import FileSystem


class DigestIndex:
    """Maps the digest of every text seen so far to the id of the document kept for it.

    All state is stored in ``folder``, so later sessions can reuse the index. The number of ``buckets``
    defaults to the shuffle partition count and is fixed at creation. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark, fs = spark, FileSystem(spark)
        self._location = fs.uri(f"{folder}/digests")
        if not fs.exists(f"{folder}/buckets"):
            fs.make_folder(self._location)
            fs.publish_text(
                f"{folder}/buckets",
                str(buckets or get_shuffle_partitions(spark.range(0))),
            )
        self._buckets = int(fs.read_text(f"{folder}/buckets"))

    def add(self, docs: DataFrame) -> DataFrame:
        """Index the new texts in ``docs`` and flag whether each row is kept.

        Texts are compared after ASCII lowercasing, with null treated as empty. An already indexed
        text keeps its existing document. For a new text, the row with the largest id is kept.
        The operation is idempotent: retrying a batch leaves the index unchanged and returns the same result.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (the number of batch rows with this text), ``kept``,
        ``text_sha256`` and the row's ``key``. A null id is kept only if its text has no non-null id. At most
        one copy of a duplicate row is ``kept``. Empty input gives empty output, and other columns are ignored.
        """
        digest = unhex(sha2(ascii_lower(null_to_empty("text")), 256))
        rows = docs.select(row_key().alias("key"), digest.alias("digest"))
        rows = materialise(rows.withColumn("serial", monotonically_increasing_id()))
        representative = F.max(struct("key.doc_id", "serial")).alias("best")
        groups = materialise(compute_group_sizes(rows, "digest", representative))
        with self.table() as table_name:
            self.unknown(groups, table_name).select(
                "digest", "best.doc_id"
            ).write.insertInto(table_name)
            # Single-row groups whose id matches the index are always kept, so omit them from the final join.
            indexed = groups.repartition(self._buckets, "digest").join(
                self._spark.table(table_name).hint("merge"), "digest"
            )
            duplicate_groups = materialise(
                indexed.filter("members > 1 OR NOT (keep_id <=> best.doc_id)")
            )
        is_unique = col("members").isNull()
        return salted_join(rows, duplicate_groups, "digest", "serial", "left").select(
            "key.doc_id",
            when(is_unique, col("key.doc_id"))
            .otherwise(col("keep_id"))
            .alias("keep_id"),
            coalesce("members", lit(1)).alias("group_size"),
            (is_unique | expr("serial = best.serial AND keep_id <=> key.doc_id")).alias(
                "kept"
            ),
            lower(F.hex("digest")).alias("text_sha256"),
            "key",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index the documents with :meth:`add` and return the kept rows with all their columns."""
        return kept_rows(docs, self.add(docs))

    def unknown(self, digests: DataFrame, table_name: str) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index.

        The result is partitioned like the index, so appending it adds one file per bucket.
        """
        index = self._spark.table(table_name).hint("merge")
        return digests.repartition(self._buckets, "digest").join(
            index, "digest", "left_anti"
        )

    @contextmanager
    def table(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark reads bucketing metadata only from the catalog. Dropping the table on exit leaves the files intact.
        """
        table_name = f"digest_index_{uuid4().hex}"
        location = self._location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id long) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
