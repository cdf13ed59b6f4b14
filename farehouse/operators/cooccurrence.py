"""Find each item's nearest neighbours by basket co-occurrence, using exact Jaccard similarity.

A basket of n items yields n * n pairs, so only baskets of at most ``SMALL_BASKET`` items are
exploded, which bounds the fan-out per row. Larger baskets are still counted exactly: they are split
into tiles of a binary matrix, and each task computes one tile's pair counts by matrix multiplication.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from farehouse.operators.joins import lookup
from farehouse.operators.reuse import materialise, materialise_if_needed
from farehouse.operators.skew import get_shuffle_partitions
from farehouse.operators.versions import top_n_per_key

SMALL_BASKET = 32
TILE_ITEMS = 512
TILE_BASKETS = 1024


def top_similar_items(memberships: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most similar items for each item, given non-null string rows ``(basket, item)``.

    Output columns are ``item``, ``rank``, ``other``, ``shared`` and ``similarity``, the Jaccard index
    of the two items' baskets. Ties are broken by ``shared`` descending, then ``other`` ascending.
    """
    basket_items = materialise(memberships.select("basket", "item").distinct())
    basket_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    large_baskets = (
        basket_items.groupBy("basket")
        .count()
        .where(col("count") > SMALL_BASKET)
        .select("basket")
    )
    partial_counts = _count_pairs_by_explode(
        lookup(basket_items, large_baskets, ["basket"], "left_anti")
    ).unionByName(
        _count_pairs_by_matmul(
            lookup(basket_items, large_baskets, ["basket"], "left_semi"),
            basket_counts,
            top_n,
        )
    )
    pair_counts = partial_counts.groupBy("item", "other").agg(
        F.sum("shared").alias("shared")
    )
    joined_df = lookup(
        lookup(pair_counts, basket_counts, ["item"], "inner"),
        basket_counts.toDF("other", "other_baskets"),
        ["other"],
        "inner",
    )
    scored_df = joined_df.withColumn(
        "similarity", expr("shared / (baskets + other_baskets - shared)")
    )
    ranked_df = top_n_per_key(
        scored_df,
        ["item"],
        [desc("similarity"), desc("shared"), "other"],
        top_n,
        "rank",
    )
    return ranked_df.select("item", "rank", "other", "shared", "similarity")


def _count_pairs_by_explode(basket_items: DataFrame) -> DataFrame:
    """Count item pairs in small baskets. Identical baskets are aggregated first and exploded once."""
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return (
        baskets.where(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("shared"))
        .withColumn("item", explode("items"))
        .select(
            "item", explode(expr("array_remove(items, item)")).alias("other"), "shared"
        )
    )


def _count_pairs_by_matmul(
    basket_items: DataFrame, basket_counts: DataFrame, top_n: int
) -> DataFrame:
    """Count item pairs in large baskets. Each tile covers one block of baskets and two bands of items."""
    basket_items = materialise_if_needed(basket_items)
    num_baskets, num_items = basket_items.agg(
        approx_count_distinct("basket"), approx_count_distinct("item")
    ).first()
    num_blocks = max(1, math.ceil(num_baskets / TILE_BASKETS))
    num_bands = max(1, math.ceil(num_items / TILE_ITEMS))
    tiled_df = (
        lookup(basket_items, basket_counts, ["item"], "inner")
        .withColumn("band", pmod(xxhash64("item"), lit(num_bands)))
        .withColumn("partner_band", explode(sequence(lit(0), lit(num_bands - 1))))
        .withColumn("block", pmod(xxhash64("basket"), lit(num_blocks)))
        .withColumn(
            "bands",
            least("band", "partner_band") * num_bands
            + greatest("band", "partner_band"),
        )
        .repartition(
            min(
                num_blocks * num_bands * num_bands, get_shuffle_partitions(basket_items)
            ),
            "block",
            "bands",
        )
    )

    def count_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        return _count_tile_pairs(tile, top_n)

    return tiled_df.groupBy("block", "bands").applyInPandas(
        count_pairs, "item STRING, other STRING, shared BIGINT"
    )


def _count_tile_pairs(tile: pd.DataFrame, top_n: int) -> pd.DataFrame:
    """Count the shared baskets of each item pair in one tile.

    If all of an item's baskets are in this tile, its pair counts are final and can be ranked locally, so
    only the best ``top_n`` are emitted. This keeps the output small when a crawler searches many rare codes.
    """
    items = tile.drop_duplicates("item").sort_values("item")
    item_names = items["item"].to_numpy()
    basket_counts = items["baskets"].to_numpy()
    basket_idx, baskets = pd.factorize(tile["basket"])
    incidence_matrix = np.zeros((len(baskets), len(item_names)), dtype=np.float32)
    incidence_matrix[basket_idx, pd.Index(item_names).get_indexer(tile["item"])] = 1
    pair_counts = (incidence_matrix.T @ incidence_matrix).astype(np.int64)
    is_local = pair_counts.diagonal() == basket_counts
    np.fill_diagonal(pair_counts, 0)
    pair_counts *= np.equal.outer(
        items["partner_band"].to_numpy(), items["band"].to_numpy()
    )
    is_final = np.logical_or.outer(is_local, is_local)
    similarity = (
        is_final
        * pair_counts
        / (np.add.outer(basket_counts, basket_counts) - pair_counts)
    )
    keep_mask = ~is_final
    np.put_along_axis(
        keep_mask, np.lexsort((-pair_counts, -similarity))[:, :top_n], True, axis=1
    )
    item_idx, other_idx = np.nonzero(keep_mask & (pair_counts > 0))
    return pd.DataFrame(
        {
            "item": item_names[item_idx],
            "other": item_names[other_idx],
            "shared": pair_counts[item_idx, other_idx],
        }
    )
