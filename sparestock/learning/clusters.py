"""K-means clustering of SKUs by seasonal demand profile."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, lit, month

from sparestock.config import HISTORY_MONTHS
from sparestock.functions.dates import in_period, month_start
from sparestock.functions.numbers import settled
from sparestock.operators.staging import firm_sales
from sparestock.parallel import run_concurrently
from sparestock.sources.scratch import materialize

# K-means can converge on a few outliers, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def seasonal_clusters(
    sales: DataFrame, as_of: date, num_clusters: int = 4, min_units: float = 100
) -> DataFrame:
    """Return the ``cluster`` and centroid ``distance`` of each SKU with at least ``min_units`` sold.

    A SKU's profile is each calendar month's share of its units over the last 24 complete months.
    """
    period = in_period(
        "sale_date", month_start(as_of, -HISTORY_MONTHS), month_start(as_of)
    )
    shares = [
        expr(f"sum(if(month = {m}, quantity, 0)) / sum(quantity)") for m in range(1, 13)
    ]
    profiles = materialize(
        firm_sales(sales.filter(period))
        .withColumn("month", month("sale_date"))
        .groupBy("sku_key")
        .agg(F.sum("quantity").alias("units"), array(*shares).alias("profile"))
        .filter(settled("units") >= min_units)
    )
    assignments = _assign_clusters(profiles, num_clusters)
    centroids = assignments.groupBy("cluster").agg(
        array(*(expr(f"avg(profile[{m}])") for m in range(12))).alias("centre")
    )
    squared_diffs = "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    return assignments.join(broadcast(centroids), "cluster").selectExpr(
        "sku_key",
        "units",
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0d, (so_far, square) -> so_far + square)) as distance",
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster") for seed in SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
