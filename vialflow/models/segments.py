"""Customer segmentation by recency, frequency and monetary value (RFM), for campaigns."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, greatest, lit, log1p, stddev_pop

from vialflow.functions.clock import resolve_date
from vialflow.plans.customers import compute_customer_rfm
from vialflow.sources.tables import Source, open_tables
from vialflow.storage import materialize

_RFM_COLUMNS = ["recency_days", "bookings", "revenue"]


def segment_customers(
    spark: SparkSession,
    source: Source,
    run_date: date | None = None,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign each customer a k-means `segment`, numbered from the lowest spend to the highest.

    Features are log-transformed and standardised, so that each has equal weight and a few very
    large accounts do not dominate the clusters.
    """
    customers = compute_customer_rfm(
        open_tables(spark, source), resolve_date(spark, run_date)
    )
    customers = materialize(customers, "customers")
    log_cols = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS
    ]
    count, *moments = customers.agg(
        F.count("*"),
        *[array(avg(log_col), stddev_pop(log_col)) for log_col in log_cols]
    ).first()
    if not count:
        return customers.withColumn("segment", lit(0))

    scaled_cols = [
        (log_col - mean) / stddev if stddev else lit(0.0)
        for log_col, (mean, stddev) in zip(log_cols, moments, strict=True)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled_cols)))
    model = KMeans(k=segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    revenues = [
        centroid[_RFM_COLUMNS.index("revenue")] for centroid in model.clusterCenters()
    ]
    revenue_ranks = lit(np.argsort(np.argsort(revenues)).tolist())
    segment = get(revenue_ranks, col("prediction")).alias("segment")
    return model.transform(features_df).select(*customers.columns, segment)
