"""Unsupervised clustering of web clients, to separate browsers from pollers, scanners and brute-force clients."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
)

from vigilog.functions.http import is_error
from vigilog.sources.scratch import store


def client_behavior(web_df: DataFrame) -> DataFrame:
    """Compute each client's request count and its ratios of errors, POSTs and distinct URLs to requests."""
    request_count = count("*")
    return web_df.groupBy("ip").agg(
        request_count.alias("requests"),
        (count_if(is_error()) / request_count).alias("error_share"),
        (count_if(col("method") == "POST") / request_count).alias("post_share"),
        (count_distinct("url") / request_count).alias("url_variety"),
    )


def client_behavior_clusters(
    web_df: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Add `cluster_no` to `client_behavior` using k-means on standardized features, with requests log-scaled."""
    features = [
        log("requests"),
        col("error_share"),
        col("post_share"),
        col("url_variety"),
    ]
    clients = store(
        client_behavior(web_df),
        **{f"mean_{index}": avg(feature) for index, feature in enumerate(features)},
        **{
            f"spread_{index}": stddev_pop(feature)
            for index, feature in enumerate(features)
        },
    )
    scaled_features = [
        (feature - clients.totals[f"mean_{index}"]) / stddev
        for index, feature in enumerate(features)
        if (stddev := clients.totals[f"spread_{index}"] or 0) > 1e-12
    ]
    if not scaled_features:
        return clients.rows.withColumn("cluster_no", lit(0))

    features_df = clients.rows.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_no"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
