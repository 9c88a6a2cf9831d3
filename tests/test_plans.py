"""Test physical plans for predicate pushdown, column pruning and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, md5, reverse, when

from quipuline.operators.allocation import allocate_in_order
from quipuline.operators.relational import join_aggregate
from quipuline.plans.bank import log_reports, network, requests, transactions
from quipuline.plans.learning import recommendations
from quipuline.plans.quality import integrity
from quipuline.plans.retail import customer_reports, product_reports
from quipuline.plans.sales import estimates, lookups, reports
from quipuline.settings import TASK_ROWS_SETTING, session_settings
from tests.support import executed_plan, make_sale, get_shuffle_metrics, write_tables


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    """Simulate large tables by disabling automatic broadcast joins and lowering the AQE skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


def test_top_products_report_pushes_down_filters_and_prunes_columns(spark, small_dir):
    plan = executed_plan(product_reports.top_products_by_city_month(spark, small_dir))
    assert (
        "EqualTo(estado,Completado), GreaterThanOrEqual(fecha_pedido,2024-01-01)"
        in plan
    )
    assert "ReadSchema: struct<cliente_id:bigint,ciudad:string>" in plan
    assert "ReadSchema: struct<producto_id:bigint,nombre_producto:string>" in plan


@pytest.mark.parametrize(
    "job",
    [
        product_reports.top_products_by_city_month,
        customer_reports.order_line_report,
        customer_reports.order_count_subquery,
        customer_reports.big_spenders_subquery,
        integrity.check_references,
        log_reports.reconcile_branches,
        network.crossing_transfers,
        requests.unknown_accounts,
        transactions.transaction_audit,
    ],
)
def test_reports_avoid_broadcast_cartesian_product_single_partition_and_python_udfs(
    spark, small_dir, job
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|Arrow",
        executed_plan(job(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job", [reports.recent_sales_all_customers, log_reports.latest_log_entries]
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", executed_plan(job(spark, small_dir))
    )


def test_recent_customer_sales_avoids_shuffle(spark, small_dir):
    plan = executed_plan(lookups.recent_customer_sales(spark, small_dir))
    assert plan.count("TakeOrderedAndProject") == 2 and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [estimates.approx_most_common_values, estimates.approx_monthly_customers]
)
def test_estimates_scan_sales_once(spark, small_dir, job):
    assert executed_plan(job(spark, small_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    ("method", "operator"),
    [("merge", "SortMergeJoin"), ("shuffle_hash", "ShuffledHashJoin")],
)
def test_forced_join_strategy_applies_to_all_three_joins(
    spark, small_dir, method, operator
):
    assert (
        executed_plan(
            customer_reports.order_line_report(spark, small_dir, join_method=method)
        ).count(operator)
        == 3
    )


@pytest.mark.parametrize("hot_customer", [-1, None])
def test_rollup_shares_shuffle_across_levels_and_balances_hot_customer(
    spark, tmp_path, hot_customer
):
    sales = [
        make_sale(
            n, "2024-01-01", cliente_id=n if n % 3 else hot_customer, producto_id=n
        )
        for n in range(6000)
    ]
    data_dir = write_tables(
        tmp_path, ventas=sales, productos=[{"producto_id": 1, "categoria": "Hogar"}]
    )
    shuffle_metrics = get_shuffle_metrics(reports.sales_rollup(spark, data_dir))
    assert sum(row_count for row_count, _ in shuffle_metrics) < 2.1 * len(sales)
    assert all(
        max(sizes) < 2 * min(sizes)
        for row_count, sizes in shuffle_metrics
        if row_count >= len(sales)
    )


def write_single_line_orders(data_dir, product_ids: list[int]) -> str:
    """Write one order per entry in `product_ids`, each from a different customer, all in one city and month."""
    order = {"fecha_pedido": date(2024, 1, 1), "estado": "Completado"}
    line = {"cantidad": 1, "precio_unitario": 5}
    return write_tables(
        data_dir,
        clientes=[{"cliente_id": n, "ciudad": "Lima"} for n in range(len(product_ids))],
        pedidos=[
            {"pedido_id": n, "cliente_id": n, **order} for n in range(len(product_ids))
        ],
        detalle_pedidos=[
            {"detalle_id": n, "pedido_id": n, "producto_id": p, **line}
            for n, p in enumerate(product_ids)
        ],
        productos=[
            {"producto_id": p, "nombre_producto": f"Producto {p}"}
            for p in set(product_ids)
        ],
    )


def test_top_products_report_shuffles_joined_lines_once(spark, small_dir):
    plan = executed_plan(product_reports.top_products_by_city_month(spark, small_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(.*nombre_producto", plan)) == 1


@pytest.mark.parametrize("broadcast_products", [0, 1])
def test_hot_product_sales_are_partitioned_by_customer(
    spark, tmp_path, monkeypatch, broadcast_products
):
    monkeypatch.setattr(product_reports, "BROADCAST_PRODUCTS", broadcast_products)
    data_dir = write_single_line_orders(
        tmp_path, [n if n % 3 else 0 for n in range(3000)]
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "500"}):
        report_df = product_reports.monthly_product_sales(spark, data_dir)
    plan = executed_plan(report_df)
    assert re.search(r"Exchange hashpartitioning\(.*nombre_producto.*cliente_id", plan)
    assert plan.count("BroadcastHashJoin") == broadcast_products
    if broadcast_products:
        assert all(
            max(sizes) < 2 * min(sizes)
            for row_count, sizes in get_shuffle_metrics(report_df)
            if row_count >= 1000
        )
        assert re.search(
            r"PushedFilters: .*Not\(EqualTo\(producto_id,0\)\).*struct<pedido_id", plan
        )


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).cast("string")
    return spark.range(30_000, numPartitions=8).select(
        key.alias("key"), md5(col("id").cast("string"))
    )


def test_skew_join_splits_hot_account_partition(spark, skewed):
    accounts_df = spark.range(1000).selectExpr(
        "string(id) AS numero_cuenta", "'Lima' AS sucursal", "id", "0 AS saldo"
    )
    transfers_df = skewed.withColumns(
        {"cuenta_origen": col("key"), "cuenta_destino": reverse("key")}
    )
    assert (
        executed_plan(requests.with_accounts(transfers_df, accounts_df)).count(
            "skew=true"
        )
        == 2
    )


def test_join_aggregate_supports_skew_join(spark, skewed):
    assert "skew=true" in executed_plan(
        join_aggregate(skewed, skewed.groupBy("key").count(), ["key"])
    )


def test_allocation_reuses_join_shuffle_without_splitting_skewed_key(spark, skewed):
    budgets_df = spark.range(1000).select(
        col("id").cast("string").alias("key"), lit(3).alias("budget")
    )
    claims_df = skewed.toDF("key", "turn").join(budgets_df, "key")
    granted_df = allocate_in_order(
        claims_df, "key", "turn", lit(1), col("budget")
    ).filter("granted")
    assert executed_plan(granted_df).count("+- Exchange hashpartitioning") == 2
    assert granted_df.count() == 3000


def test_recommendations_use_skew_join_when_all_customers_share_candidates(
    spark, tmp_path
):
    sales = [
        make_sale(n, "2023-01-01", cliente_id=n * 7919 % 20_011, producto_id=n % 5)
        for n in range(20_000)
    ]
    recommendations_df = recommendations.recommend_products(
        spark, write_tables(tmp_path, ventas=sales), suggestions=1
    )
    # AQE splits skewed partitions at map task boundaries, so the map tasks must not be coalesced into one.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert executed_plan(recommendations_df).count("skew=true) [shelf") == 2
