"""Recipe similarity search and clustering."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, desc, lit, when, zeroifnull

from plantledger.functions.money import sum_kilos
from plantledger.operators.similarity import find_similar_pairs
from plantledger.session import run_concurrently
from plantledger.sources.dataset import Dataset, Source
from plantledger.sources.scratch import materialize


def similar_recipes(
    spark: SparkSession, source: Source, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of recipes with near-duplicate ingredient sets, as candidates for merging."""
    return find_similar_pairs(
        Dataset.open(spark, source)["ingredients_in_recipes"], threshold
    )


def recipe_clusters(
    spark: SparkSession,
    source: Source,
    features: int = 10,
    clusters: int = 8,
    starts: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Cluster recipes into product families with k-means on their ingredient composition.

    Each feature is the share of a recipe's weight from one of the most used ingredients. K-means
    can converge to a poor local optimum, so the best of ``starts`` initializations is used. Returns
    each recipe's cluster and its squared distance from the mean of that cluster's members.
    """
    lines = Dataset.open(spark, source)["ingredients_in_recipes"].filter(
        F.col("amount") > 0
    )
    usage_counts = (
        lines.groupBy("ingredient").count().orderBy(desc("count"), "ingredient")
    )
    top_ingredients = [row.ingredient for row in usage_counts.limit(features).collect()]
    share_cols = [f"share_{index}" for index in range(len(top_ingredients))]
    recipe_features = materialize(
        lines.groupBy("recipe").agg(
            sum_kilos().alias("weight"),
            *[
                _ingredient_share(name).alias(col)
                for name, col in zip(top_ingredients, share_cols, strict=True)
            ],
        )
    )
    if top_ingredients:
        training_df = recipe_features.withColumn(
            "features", array_to_vector(array(*share_cols))
        )
        clustered = _fit_best_model(
            training_df, clusters, range(seed, seed + starts)
        ).transform(training_df)
    else:
        clustered = recipe_features.withColumn("cluster_id", lit(0))

    # One row per cluster, so small enough to broadcast.
    centroids = clustered.groupBy("cluster_id").agg(
        array(*map(avg, share_cols)).alias("mean")
    )
    diffs = [F.col(col) - F.col("mean")[index] for index, col in enumerate(share_cols)]
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "recipe",
        sum(map(F.col, share_cols), lit(0.0)).alias("feature_share"),
        "cluster_id",
        sum((diff * diff for diff in diffs), lit(0.0)).alias("squared_distance"),
    )


def _ingredient_share(ingredient: str) -> Column:
    weight = sum_kilos(when(F.col("ingredient") == ingredient, F.col("amount")))
    return zeroifnull(weight).cast("double") / sum_kilos()


def _fit_best_model(
    training_df: DataFrame, num_clusters: int, seeds: range
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster_id"
        ).fit(training_df)

    models = run_concurrently(training_df.sparkSession, fit, seeds)
    return min(models, key=lambda model: model.summary.trainingCost)
