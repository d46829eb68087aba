"""Clustering of team seasons by playing style, across all leagues."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.schemas import LEAGUE_SEASON
from matchmart.storage.scratch import materialize


def team_style_clusters(
    sides_df: DataFrame, num_clusters: int = 5, min_matches: int = 10, seed: int = 0
) -> DataFrame:
    """Cluster team seasons in `team_results` with k-means on goals scored and conceded, draws and clean sheets.

    Features are standardised to zero mean and unit variance so that they carry equal weight.
    """
    features = {
        "scored": F.avg("goals_for"),
        "conceded": F.avg("goals_against"),
        "draw_share": F.avg((F.col("result") == "D").cast("int")),
        "clean_sheet_share": F.avg((F.col("goals_against") == 0).cast("int")),
    }
    profiles_df = materialize(
        sides_df.groupBy(*LEAGUE_SEASON, "team_id")
        .agg(
            F.count("*").alias("played"),
            *[feature.alias(name) for name, feature in features.items()]
        )
        .filter(F.col("played") >= min_matches)
        .drop("played")
    )
    stats = profiles_df.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)).alias(name) for name in features]
    ).first()
    scaled_features = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in stats.asDict().items()
        if stddev
    ]
    if not scaled_features:
        return profiles_df.withColumn("style_no", F.lit(0))
    features_df = profiles_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.02, predictionCol="style_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
