"""Monthly sales forecasts per store for the next year.

Monthly sales are modelled as store size times the chain's yearly level times the chain's seasonal
index. One store's history is too noisy to estimate trend or seasonality, so both are pooled across stores.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    least,
    lit,
    make_date,
    make_ym_interval,
    max_by,
    median,
    month,
    product,
    sequence,
    trunc,
    try_divide,
    when,
)

from quipuline.functions.money import coalesce_to_zero
from quipuline.sources.layout import within
from quipuline.sources.scratch import materialize
from quipuline.sources.tables import read_table

# Weight of each year relative to the following one when estimating store size.
YEARLY_DECAY = 0.8
# Seasonal indices are shrunk halfway towards 1 when the history contains this many sales.
SEASON_PRIOR_SALES = 200
# Year-over-year growth factors are clipped to this range.
GROWTH_BOUNDS = (0.6, 2.0)
# A month is an outlier if its ratio to the yearly median exceeds that calendar month's median ratio by this factor.
OUTLIER_FACTOR = 3.0


def forecast_branch_sales(
    spark: SparkSession, data_dir: str, year: int = 2024, history_years: int = 4
) -> DataFrame:
    """Forecast each store's monthly sales for ``year`` from prior years, and include the actual sales."""
    sales = read_table(spark, data_dir, "ventas")
    in_date_range = within(
        "fecha_venta", date(year - history_years, 1, 1), date(year + 1, 1, 1)
    )
    monthly = sales.filter(in_date_range).groupBy(
        "sucursal_id", trunc("fecha_venta", "month").alias("mes")
    )
    monthly = materialize(
        monthly.agg(F.sum("total").alias("total"), count("*").alias("sales")), "monthly"
    )

    forecast = forecast_year(monthly.filter(F.year("mes") < year), year)
    return forecast.join(monthly, ["sucursal_id", "mes"], "left").select(
        *forecast.columns, coalesce_to_zero("total").alias("ventas_reales")
    )


def forecast_year(monthly: DataFrame, year: int) -> DataFrame:
    """Compute ``pronostico`` per store and month of ``year`` from earlier months' ``total`` and ``sales`` count."""
    history = _fill_missing_months(_scale_down_outliers(monthly), date(year - 1, 12, 1))
    history = materialize(
        history.join(_compute_yearly_levels(history), "year"), "history"
    )
    seasonal_indices = _compute_seasonal_indices(history)

    weight = F.pow(lit(YEARLY_DECAY), year - col("year"))
    expected = weight * col("level") * col("season")
    store_size = coalesce(
        try_divide(F.sum(weight * col("sold")), F.sum(expected)), lit(0.0)
    )
    by_store = history.join(seasonal_indices, "month").groupBy("sucursal_id")
    baselines = by_store.agg((store_size * max_by("next_level", "year")).alias("usual"))

    months = baselines.withColumn("month", explode(sequence(lit(1), lit(12))))
    return months.join(seasonal_indices, "month", "left").select(
        "sucursal_id",
        make_date(lit(year), "month", lit(1)).alias("mes"),
        (col("usual") * coalesce("season", lit(1.0))).alias("pronostico"),
    )


def _scale_down_outliers(monthly: DataFrame) -> DataFrame:
    """Scale chain-wide outlier months down to their typical level, so they do not distort seasonality or trend."""
    chain_totals = monthly.groupBy("mes").agg(
        F.sum("total").cast("double").alias("sold")
    )
    ratio_to_median = try_divide(
        "sold", median("sold").over(Window.partitionBy(F.year("mes")))
    )
    excess = try_divide(
        "height", median("height").over(Window.partitionBy(month("mes")))
    )
    excess_by_month = chain_totals.withColumn("height", ratio_to_median).select(
        "mes", excess.alias("excess")
    )
    scale = when(col("excess") > OUTLIER_FACTOR, col("excess")).otherwise(1.0)
    return monthly.join(excess_by_month, "mes").withColumn(
        "total", col("total") / scale
    )


def _fill_missing_months(monthly: DataFrame, last_month: date) -> DataFrame:
    """Return one row per store and month since the store's first sale, filling gaps in ``sold`` with zero."""
    month_range = sequence(
        F.min("mes"), lit(last_month), make_ym_interval(months=lit(1))
    )
    calendar = monthly.groupBy("sucursal_id").agg(explode(month_range).alias("mes"))
    return calendar.join(monthly, ["sucursal_id", "mes"], "left").select(
        "sucursal_id",
        F.year("mes").alias("year"),
        month("mes").alias("month"),
        coalesce(col("total").cast("double"), lit(0.0)).alias("sold"),
        "sales",
    )


def _compute_yearly_levels(history: DataFrame) -> DataFrame:
    """Compound same-store growth into each year's ``level``, and linearly extrapolate its ``next_level``."""
    prior_year_sales = lag("sold", 12).over(
        Window.partitionBy("sucursal_id").orderBy("year", "month")
    )
    ratio = try_divide(
        F.sum(when(col("year_ago").isNotNull(), col("sold"))), F.sum("year_ago")
    )
    min_growth, max_growth = map(lit, GROWTH_BOUNDS)
    clipped_ratio = least(greatest(coalesce(ratio, lit(1.0)), min_growth), max_growth)
    growth = (
        history.withColumn("year_ago", prior_year_sales)
        .groupBy("year")
        .agg(clipped_ratio.alias("growth"))
    )
    level = product("growth").over(Window.orderBy("year"))
    return growth.select(
        "year",
        level.alias("level"),
        (level * (2 - 1 / col("growth"))).alias("next_level"),
    )


def _compute_seasonal_indices(history: DataFrame) -> DataFrame:
    """Compute each calendar month's ratio of actual sales to a non-seasonal baseline, shrunk towards 1."""
    store_window = Window.partitionBy("sucursal_id")
    baseline = (
        col("level")
        * F.sum("sold").over(store_window)
        / F.sum("level").over(store_window)
    )
    ratio = greatest(
        coalesce(try_divide(F.sum("sold"), F.sum("even")), lit(1.0)), lit(0.0)
    )
    seasonal_weight = history.agg(
        F.sum("sales") / (F.sum("sales") + SEASON_PRIOR_SALES)
    ).scalar()
    ratios = (
        history.withColumn("even", baseline).groupBy("month").agg(ratio.alias("ratio"))
    )
    return ratios.select(
        "month", (1 + seasonal_weight * (col("ratio") - 1)).alias("season")
    )
