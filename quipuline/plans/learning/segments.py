"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from quipuline.functions.money import total
from quipuline.sources.layout import within
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_table

RFM_COLUMNS = ("recencia", "frecuencia", "gasto")
# Width of a training grid cell, in standard deviations. It is much smaller than any cluster.
GRID_CELL_SIZE = 0.05


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    segments: int = 5,
    start: date = date(2020, 1, 1),
    end: date = date(2025, 1, 1),
    seed: int = 1,
) -> DataFrame:
    """Cluster the customers who bought from ``start`` up to ``end`` by recency, frequency and spending.

    Features are log-transformed and standardized. K-means is fitted on the weighted cell means of a fine
    grid, whose size does not grow with the number of customers, and then assigns every customer a segment.
    """
    sales = read_table(spark, data_dir, "ventas")
    purchases = sales.filter(within("fecha_venta", start, end) & (col("total") > 0))
    customers = purchases.groupBy("cliente_id").agg(
        datediff(lit(end), F.max("fecha_venta")).alias("recencia"),
        count("*").alias("frecuencia"),
        total("total").alias("gasto"),
    )
    points = _with_scaled_features(materialize(customers, "customers"))

    features = [col("point")[i] for i in range(len(RFM_COLUMNS))]
    cells = points.groupBy(
        array(*(floor(feature / GRID_CELL_SIZE) for feature in features)).alias("cell")
    ).agg(
        array_to_vector(array(*map(avg, features))).alias("features"),
        count("*").alias("weight"),
    )
    cells = materialize(cells.sortWithinPartitions("cell"), "cells")
    if cells.count() < 2:
        return customers.withColumn("segmento", lit(0))

    kmeans = KMeans(
        k=segments,
        weightCol="weight",
        predictionCol="segmento",
        maxIter=100,
        tol=0.01,
        seed=seed,
    )
    predictions = kmeans.fit(cells).transform(
        points.withColumn("features", array_to_vector(col("point")))
    )
    return predictions.select(*customers.columns, "segmento")


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add ``point``: the log-transformed RFM features, each scaled to mean 0 and variance 1, or 0 if constant."""
    log_features = [log1p(column) for column in RFM_COLUMNS]
    moments = customers.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features)
    ).first()
    scaled = (
        (x - mean) / stddev if has_variance else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(log_features, moments)
    )
    return customers.withColumn("point", array(*scaled))
