"""Recommend destinations that a user has not searched yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, expr, lit

from farehouse.operators.cooccurrence import top_similar_items
from farehouse.operators.joins import lookup, union_by_name
from farehouse.operators.reuse import materialise
from farehouse.operators.sequences import along, sum_before
from farehouse.operators.versions import top_n_per_key


def recommend_destinations(
    history: DataFrame, top_n: int = 5, num_neighbours: int = 10
) -> DataFrame:
    """Return the ``top_n`` new destinations for each user, given ``(user_id, destination)`` rows.

    Uses item-based collaborative filtering: each destination a user searched adds its similarity
    to the scores of its ``num_neighbours`` nearest neighbours by user overlap. Popular destinations
    fill any remaining slots. A user with n destinations needs only the n + ``top_n`` most popular,
    which avoids a cross join of users and destinations.
    """
    interactions = materialise(history.select("user_id", "destination").distinct())
    candidates = (
        union_by_name(
            [
                _score_similar_destinations(interactions, num_neighbours),
                _get_popular_destinations(interactions, top_n),
                interactions.withColumn("is_known", lit(True)),
            ]
        )
        .groupBy("user_id", "destination")
        .agg(
            F.sum("similarity").alias("votes"),
            F.min("place").alias("place"),
            count("is_known").alias("known"),
        )
        .filter("known = 0")
    )
    # Floating-point sums depend on row order, so round them to keep tie-breaking deterministic.
    order_by = [
        F.round("votes", 9).desc_nulls_last(),
        asc_nulls_last("place"),
        "destination",
    ]
    ranked_df = top_n_per_key(
        candidates, ["user_id"], order_by, top_n, "suggestion_rank"
    )
    return ranked_df.select("user_id", "suggestion_rank", "destination")


def _score_similar_destinations(
    interactions: DataFrame, num_neighbours: int
) -> DataFrame:
    neighbours = top_similar_items(
        interactions.toDF("basket", "item"), num_neighbours
    ).withColumnRenamed("item", "destination")
    scored_df = lookup(interactions, neighbours, ["destination"], "inner")
    return scored_df.selectExpr("user_id", "other AS destination", "similarity")


def _get_popular_destinations(interactions: DataFrame, top_n: int) -> DataFrame:
    """Return enough of the most popular destinations per user to include ``top_n`` new ones."""
    popularity = (
        interactions.groupBy("destination")
        .agg(expr("-count(*) AS rarity"))
        .withColumn("one", lit(1))
    )
    popularity_ranks = along(
        popularity, ["one"], ["rarity", "destination"], place=sum_before("one")
    ).select("destination", "place")
    counts_per_user = interactions.groupBy("user_id").count()
    candidate_ranks = counts_per_user.selectExpr(
        "user_id", f"explode(sequence(0, count + {top_n - 1})) AS place"
    )
    return lookup(candidate_ranks, popularity_ranks, ["place"], "inner")
