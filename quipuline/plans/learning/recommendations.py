"""Top-N product recommendations for each customer.

A product's score is the customer's affinity for its category times the product's share of that category's
buyers. The ranking within a category is therefore the same for all customers, and a customer who has
bought ``k`` of its products finds their top ``n`` unpurchased ones within the first ``n + k`` ranks. Limiting
candidates to that depth gives the exact top ``n`` without a cross join of customers and products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from quipuline.operators.relational import top_n_per_group, join_aggregate
from quipuline.operators.running import running_totals
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_tables

# Weight of the global popularity prior, in purchases. It smooths the affinities of customers with little history.
PRIOR_PURCHASES = 1.0
# The ``shelf`` column identifies a product ranking: one per category, plus this key for the global ranking.
ALL_CATEGORIES = ""
RANKS_PER_CHUNK = 1000


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    before: date = date(2024, 1, 1),
    suggestions: int = 10,
) -> DataFrame:
    """Recommend the top products that each customer has not bought yet, based on purchases ``before`` a date."""
    sales, products = read_tables(spark, data_dir, "ventas", "productos")
    purchases = sales.filter((col("cantidad") > 0) & (col("fecha_venta") < before))
    interactions = (
        purchases.select("cliente_id", "producto_id")
        .distinct()
        .join(products, "producto_id", "left")
    )
    category = concat_ws(":", lit("categoria"), "categoria").alias("category")
    interactions = materialize(
        interactions.select("cliente_id", "producto_id", category), "purchases"
    )

    exploded = interactions.withColumn(
        "shelf", explode(array("category", lit(ALL_CATEGORIES)))
    )
    affinities = exploded.groupBy("cliente_id", "shelf").agg(count("*").alias("bought"))
    candidates = _score_candidates(
        affinities, _rank_products_by_popularity(interactions), suggestions
    )
    # Union purchases with a null score, so one shuffle both deduplicates candidates and excludes purchased products.
    scored = (
        candidates.unionByName(interactions.drop("category"), allowMissingColumns=True)
        .groupBy("cliente_id", "producto_id")
        .agg(
            F.max("score").alias("score"),
            bool_and(col("score").isNotNull()).alias("new"),
        )
    )
    order_by = [desc("score"), asc("producto_id")]
    top_products = top_n_per_group(
        scored.filter("new"), ["cliente_id"], order_by, suggestions, "posicion"
    )
    return top_products.select("cliente_id", "posicion", "producto_id")


def _score_candidates(
    affinities: DataFrame, rankings: DataFrame, suggestions: int
) -> DataFrame:
    """Score the top products of each ranking per customer, pruning those that cannot reach the overall top N."""
    affinity_score = when(
        col("shelf") != ALL_CATEGORIES, col("bought") * col("category_share")
    ).otherwise(0.0)
    score = affinity_score + PRIOR_PURCHASES * col("shop_share")
    max_rank = col("bought") + suggestions

    # A ranking has enough unpurchased products up to max_rank, so the score there is a lower bound for all rankings.
    cutoffs = affinities.withColumn("place", max_rank).join(
        rankings, ["shelf", "place"], "left"
    )
    score_threshold = coalesce(
        F.max(score).over(Window.partitionBy("cliente_id")), lit(0.0)
    )
    with_threshold = cutoffs.select(*affinities.columns, score_threshold.alias("floor"))
    candidates = _explode_ranks(with_threshold, max_rank).join(
        rankings, ["shelf", "place"]
    )
    return candidates.filter(score >= col("floor")).select(
        "cliente_id", "producto_id", score.alias("score")
    )


def _rank_products_by_popularity(interactions: DataFrame) -> DataFrame:
    """Compute each product's rank by buyer count (``place``) and share of buyers, per category and globally."""
    buyer_counts = materialize(
        interactions.groupBy("producto_id", "category").agg(count("*").alias("buyers")),
        "buyers",
    )
    category_totals = buyer_counts.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    shares = join_aggregate(buyer_counts, category_totals, ["category"]).select(
        "producto_id",
        "buyers",
        (col("buyers") / col("category_buyers")).alias("category_share"),
        (col("buyers") / interactions.count()).alias("shop_share"),
        explode(array("category", lit(ALL_CATEGORIES))).alias("shelf"),
    )
    ranked = running_totals(
        shares, ["shelf"], [desc("buyers"), "producto_id"], {"place": lit(1)}
    )
    return materialize(ranked, "shelves")


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each row into one row per ``place`` from 1 to ``max_rank``.

    The walk-in customer has bought most of the catalogue, so ranges are chunked and repartitioned to avoid skew.
    """
    chunks = df.withColumn(
        "start",
        explode(sequence(lit(1), max_rank, lit(RANKS_PER_CHUNK).cast("bigint"))),
    )
    ranks = sequence("start", least(col("start") + RANKS_PER_CHUNK - 1, max_rank))
    return (
        chunks.repartition("cliente_id", "start")
        .withColumn("place", explode(ranks))
        .drop("start")
    )
