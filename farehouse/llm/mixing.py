"""Mix sources to target weights, producing shuffled shards of equal size.

Each source is laid out as a stream of its documents in hash order, repeated as needed to reach its
target, and split into blocks of equal word count. :mod:`~farehouse.llm.splitting_tree` assigns the
blocks to shards, and each shard is shuffled independently. Planning moves sizes and ids, never texts.
Sources may be of any size, but the source table (one row per source) must fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from farehouse.llm.splitting_tree import assign_blocks_to_shards
from farehouse.llm.tables import (
    compute_group_sizes,
    salted_join,
    to_keyed_rows,
    row_key,
    with_running_total,
    drop_rows_by_key,
)
from farehouse.llm.text import WORD_PATTERN, null_to_empty
from farehouse.operators.reuse import materialise


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_epochs`` copies per document."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    shard_words: int = 8_000_000
    min_shards: int = 8
    seed: int = 0


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default))


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by code point with null last."""
    return get(array(*map(lit, weights)), col("rank") % len(weights))


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: one row per document in ``rows``, per source in ``sources`` and per sampled copy in ``draws``."""

    docs: DataFrame
    rows: DataFrame
    sources: DataFrame
    draws: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Report each document's word count (``size``), sampled words (``taken``), and source size and ``target``."""
        doc_shards = self.draws.groupBy("serial").agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        shards = coalesce("shards", array())
        joined = salted_join(self.rows, self.sources, "origin", "serial").join(
            doc_shards, "serial", "left"
        )
        sampled_words = (col("size") * size(shards)).alias("taken")
        return joined.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            shards.alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return every sampled copy with its original columns. Each partition is one shard, in shuffled order."""
        duplicate_keys = materialise(
            compute_group_sizes(self.rows, "key").filter("members > 1")
        )
        unique_docs = drop_rows_by_key(
            to_keyed_rows(self.docs, _key()),
            duplicate_keys.withColumn("keep_one", lit(True)),
        )
        samples = salted_join(
            self.draws, unique_docs, "key", "turn", sizes=duplicate_keys
        )
        return (
            samples.repartitionById(self.shards, "shard")
            .sortWithinPartitions("turn")
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan how many times each document is sampled and which shard each copy goes to.

    The word budget is split across sources by ``weight``; any source's shortfall is redistributed to the others.
    Only whole documents are sampled, so a source misses its target by at most half a document.

    Null is a valid source. A null or empty text has size 0 and is never sampled. Rows with null or duplicate
    ids count separately; rows with the same id, source and text all take their other columns from one of them.
    The plan depends on the rows and the seed, not on row order. Empty input gives an empty mix.
    """
    source = col("source").cast("string")
    rows = docs.select(
        _key().alias("key"),
        struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
            "origin"
        ),
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        monotonically_increasing_id().alias("serial"),
    )
    rows = materialise(rows)
    sources = materialise(_compute_source_targets(rows, weight, config))
    total_words = sources.agg(F.sum("words")).first()[0] or 0
    num_shards = max(config.min_shards, math.ceil(total_words / config.shard_words))
    quotas = sources.select(
        "rank", ceil(col("words") / config.block_words).alias("quota")
    )
    draws = (
        _assign_stream_positions(rows, sources, config.seed)
        .withColumn("block", expr(f"position div {config.block_words}"))
        # Force a sort-merge join: Spark would estimate the blocks from their pre-explode rows and broadcast them.
        .join(
            assign_blocks_to_shards(quotas, num_shards, config.seed).hint("merge"),
            ["rank", "block"],
        )
        .select(
            "serial",
            "key",
            "shard",
            xxhash64(lit(config.seed), "rank", "position").alias("turn"),
        )
    )
    return MixPlan(docs, rows, sources, draws, num_shards)


def _key() -> Column:
    return row_key(col("source").cast("string"))


def _compute_source_targets(
    rows: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Compute each source's ``rank``, ``source_size``, ``target`` and rounded target (``words``).

    Uses water-filling: each target is a common level times the weight, capped at the source's capacity.
    Assuming the k most constrained sources are saturated never overestimates the level and is exact
    for some k, so the level is the maximum over all k.
    """
    capacity = config.max_epochs * col("source_size")
    saturation_window = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "rank"
    )
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = config.share * F.sum("source_size").over(global_window) - (
        F.sum(capacity).over(saturation_window) - capacity
    )
    weight_left = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + col("weight")
    )
    return (
        compute_group_sizes(rows, "origin", F.sum("size").alias("source_size"))
        .withColumns(
            {
                "source": col("origin.source"),
                "rank": row_number().over(Window.orderBy("origin")) - 1,
            }
        )
        .withColumn("weight", weight.cast("double"))
        .withColumn(
            "level",
            when(col("weight") > 0, try_divide(words_left, weight_left)).otherwise(0.0),
        )
        .withColumn(
            "target",
            least(
                capacity.cast("double"),
                F.max("level").over(global_window) * col("weight"),
            ),
        )
        .withColumn("words", F.round("target").cast("long"))
        .drop("level")
    )


def _assign_stream_positions(
    rows: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return one row per sampled copy, with its word offset (``position``) in the stream of its source (``rank``).

    The final partial epoch takes documents while they fit, then the one that best fills the remaining gap.
    """
    shuffled = rows.filter("size > 0").withColumn("order", xxhash64(lit(seed), "key"))
    doc_offsets = with_running_total(
        shuffled, "origin", ["order", "key", "serial"], "size"
    )
    doc_offsets = materialise(
        salted_join(doc_offsets, sources, "origin", "serial").selectExpr(
            *("serial", "key", "size", "before", "rank", "source_size"),
            "words div source_size AS epochs",
            "words % source_size - before AS room",
        )
    )
    overflow = doc_offsets.filter("size > room")
    gaps = materialise(
        compute_group_sizes(
            overflow,
            "rank",
            F.max("room").alias("gap"),
            F.min("before").alias("gap_start"),
        )
    )
    gap_error = F.abs(col("size") - col("gap"))
    best_fit_draws = (
        salted_join(overflow, gaps, "rank", "serial")
        .filter(gap_error < col("gap"))
        .withColumn("position", expr("epochs * source_size + gap_start"))
        .groupBy("rank")
        .agg(
            min_by(
                struct("serial", "key", "position"), struct(gap_error, "before")
            ).alias("copy")
        )
    )
    num_copies = expr("int(epochs) + int(size <= room)")
    draws = doc_offsets.filter(num_copies > 0).withColumn(
        "epoch", explode(sequence(lit(0), num_copies - 1))
    )
    draws = draws.selectExpr(
        "rank", "serial", "key", "epoch * source_size + before AS position"
    )
    return draws.unionByName(best_fit_draws.select("rank", "copy.*"))
