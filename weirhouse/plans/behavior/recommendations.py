"""Recommend unseen items to each user based on the categories they browse.

Every item belongs to two *candidate pools* (the ``shelf`` column): its category's
pool and the global pool. Pools are ranked by distinct users per item. An item's
score in a pool is the user's interest in that pool times the item's share of its
interactions. If a user has seen ``s`` items in a pool, the top ``n`` unseen items
are within the first ``n + s`` ranks, so candidates grow linearly with the actions
and no user-user or item-item pairs are generated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.times import date_to_epoch_seconds
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.running import running_count
from weirhouse.operators.sizing import materialize_if_large
from weirhouse.operators.windows import top_n_per_key
from weirhouse.plans.behavior.actions import load_actions
from weirhouse.storage import materialize

NUM_RECOMMENDATIONS = 5
HOLDOUT_START_DATE = date(2024, 3, 5)

# Category IDs are 32-bit, so this ID cannot collide with one.
_GLOBAL_POOL_ID = 1 << 40
# Interest in a category is the number of its items seen. The global pool uses this fixed weight.
_GLOBAL_POOL_WEIGHT = 8.0


def _assign_candidate_pools(rows: DataFrame) -> DataFrame:
    pool_ids = F.array(F.col("category_id").cast("bigint"), F.lit(_GLOBAL_POOL_ID))
    return rows.withColumn("shelf", F.explode(pool_ids)).drop("category_id")


def _rank_pool_items(items: DataFrame) -> DataFrame:
    """Return each pool's items with their rank (``place``) and ``share`` of its interactions."""
    pool_items = _assign_candidate_pools(items).withColumn("rarity", -F.col("users"))
    pool_totals = pool_items.groupBy("shelf").agg(F.sum("users").alias("audience"))
    ranked = materialize_if_large(
        running_count(pool_items, ["shelf"], ["rarity", "item_id"], "place")
    )
    return lookup_join(ranked, pool_totals, ["shelf"]).selectExpr(
        "shelf", "place", "item_id", "users / audience AS share"
    )


def _generate_candidate_ranks(seen_items: DataFrame, n: int) -> DataFrame:
    """Generate ranks 1 to ``n + s`` for each user and pool, with the user's ``interest``."""
    keys = ["user_id", "shelf"]
    pool_interactions = _assign_candidate_pools(seen_items)
    interest = F.when(F.col("shelf") == _GLOBAL_POOL_ID, _GLOBAL_POOL_WEIGHT).otherwise(
        F.count("*")
    )
    user_interests = pool_interactions.groupBy(*keys).agg(interest.alias("interest"))
    # Each seen item adds one more rank, so even a very active user never needs a large array.
    numbered = materialize_if_large(
        running_count(pool_interactions, keys, ["item_id"], "nth").drop("item_id")
    )
    ranks = F.expr(f"sequence(IF(nth = 1, 1, {n} + nth), {n} + nth)")
    return lookup_join(numbered, user_interests, keys).withColumn(
        "place", F.explode(ranks)
    )


def recommend(actions: DataFrame, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return up to ``n`` top-scoring items per user, excluding items they have interacted with."""
    interactions = materialize(
        actions.groupBy("user_id", "item_id").agg(
            F.min("category_id").alias("category_id")
        )
    )
    # Use each item's most frequent category, so a few mislabeled actions do not reclassify it.
    category = F.mode("category_id", deterministic=True).alias("category_id")
    items = materialize_if_large(
        interactions.groupBy("item_id").agg(category, F.count("*").alias("users"))
    )
    seen_items = materialize_if_large(
        lookup_join(interactions.drop("category_id"), items.drop("users"), ["item_id"])
    )
    scores = (
        lookup_join(
            materialize_if_large(_generate_candidate_ranks(seen_items, n)),
            _rank_pool_items(items),
            ["shelf", "place"],
        )
        .groupBy("user_id", "item_id")
        .agg(F.max(F.col("interest") * F.col("share")).alias("score"))
        .join(interactions, ["user_id", "item_id"], "left_anti")
    )
    top_items = top_n_per_key(scores, ["user_id"], n, F.desc("score"), "item_id")
    return top_items.select("user_id", "rank", "item_id")


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen items per user, using the actions before the holdout date."""
    is_before_holdout = F.col("ts") < date_to_epoch_seconds(HOLDOUT_START_DATE)
    return recommend(load_actions(spark, data_dir).filter(is_before_holdout))
