"""Order cancellation prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, log, lower, trim, when

from quipuline.plans.retail.product_reports import COMPLETED
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_tables

CANCELLED = "Cancelado"
# Each threshold adds a binary feature that is set when the customer's tenure at order time is below it.
TENURE_THRESHOLDS_DAYS = (0, 30, 90, 180, 365)
TYPICAL_LOG_TOTAL = 5.5
NUM_HASHED_FEATURES = 2**11
# L2 regularization strength, as a prior weight in orders. It prevents overfitting to rare cities.
PRIOR_ORDERS = 5.0


def build_order_features(
    orders: DataFrame, customers: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the orders with features known at order time, and the feature names. Features are never null."""
    has_positive_total = coalesce(col("total") > 0, lit(False))
    tenure = datediff("fecha_pedido", "fecha_registro")
    features = {
        "log_total": when(
            has_positive_total, F.round(log("total") - TYPICAL_LOG_TOTAL, 1)
        ).otherwise(0.0),
        "unpriced": (~has_positive_total).cast("double"),
        "city": coalesce(lower(trim("ciudad")), lit("")),
        "active": coalesce(col("activo").cast("string"), lit("")),
        **{
            f"under_{days}_days": when(tenure < days, 1.0).otherwise(0.0)
            for days in TENURE_THRESHOLDS_DAYS
        },
    }
    return orders.join(customers, "cliente_id", "left").withColumns(features), list(
        features
    )


def predict_order_cancellation(
    spark: SparkSession, data_dir: str, split: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict the cancellation probability of orders from ``split`` on, training on earlier finished orders.

    Fits a logistic regression on order total and customer city, status and tenure. Orders with identical
    features are first aggregated into weighted rows, so training cost does not grow with the number of
    orders. If the training data has only one class, its cancellation rate is returned (0.5 if it is empty).
    """
    orders, feature_columns = build_order_features(
        *read_tables(spark, data_dir, "pedidos", "clientes")
    )
    training_orders = orders.filter(
        (col("fecha_pedido") < split) & col("estado").isin(CANCELLED, COMPLETED)
    )
    label = (col("estado") == CANCELLED).cast("double").alias("label")
    examples = materialize(
        training_orders.groupBy(*feature_columns, label).count(), "examples"
    )
    num_orders, num_cancelled = examples.agg(
        F.sum("count"), F.sum(col("count") * col("label"))
    ).first()

    orders_to_score = orders.filter(col("fecha_pedido") >= split).drop("estado")
    if not num_orders or num_cancelled in (0, num_orders):
        base_rate = num_cancelled / num_orders if num_orders else 0.5
        return orders_to_score.select(
            "pedido_id", "fecha_pedido", lit(base_rate).alias("probabilidad")
        )

    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=PRIOR_ORDERS / num_orders, standardization=False
    )
    scored = regression.fit(hasher.transform(examples)).transform(
        hasher.transform(orders_to_score)
    )
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return scored.select("pedido_id", "fecha_pedido", probability.alias("probabilidad"))
