"""Test that the models outperform simple baselines on holdout data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from quipuline.plans.learning.anomalies import flag_unusual_transfers
from quipuline.plans.learning.cancellations import predict_order_cancellation
from quipuline.plans.learning.forecasts import forecast_branch_sales
from quipuline.plans.learning.recommendations import recommend_products
from quipuline.plans.learning.segments import segment_customers
from tests.support import (
    accounts,
    assert_matches_sql,
    to_multiset,
    load_rows,
    make_sale,
    sql_rows,
    make_transfer_requests,
    write_tables,
)


@pytest.fixture(params=["medium_dir", "large_dir"])
def ample_dir(request) -> str:
    return request.getfixturevalue(request.param)


def log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def area_under_curve(labels, scores) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_cancellation_model_beats_base_rate_and_order_total_baselines(spark, ample_dir):
    labelled_sql = "FROM pedidos WHERE estado IN ('Cancelado', 'Completado') AND year(fecha_pedido)"
    [(base_rate,)] = sql_rows(
        ample_dir, f"SELECT avg((estado = 'Cancelado')::INT) {labelled_sql} < 2025"
    )
    holdout_sql = f"SELECT pedido_id, estado = 'Cancelado', coalesce(total::DOUBLE, -1e18) {labelled_sql} >= 2025"
    order_ids, labels, totals = map(np.array, zip(*sql_rows(ample_dir, holdout_sql)))
    predictions = {
        row.pedido_id: row.probabilidad
        for row in predict_order_cancellation(spark, ample_dir).collect()
    }
    probabilities = np.array([predictions[order_id] for order_id in order_ids])

    assert log_loss(labels, probabilities) < 0.97 * log_loss(
        labels, np.full(len(order_ids), base_rate)
    )
    assert area_under_curve(labels, probabilities) > area_under_curve(labels, totals)


def test_cancellation_model_scores_every_holdout_order_without_label_leakage(
    spark, any_dir, tmp_path
):
    predictions_df = predict_order_cancellation(spark, any_dir)
    holdout_sql = (
        "SELECT pedido_id, fecha_pedido FROM pedidos WHERE year(fecha_pedido) >= 2025"
    )
    assert_matches_sql(
        predictions_df.where("probabilidad BETWEEN 0 AND 1").drop("probabilidad"),
        any_dir,
        holdout_sql,
    )

    orders = [
        (
            {**order, "estado": "Cancelado"}
            if (order["fecha_pedido"] or date.min).year >= 2025
            else order
        )
        for order in load_rows(any_dir, "pedidos")
    ]
    relabelled_dir = write_tables(
        tmp_path, pedidos=orders, clientes=load_rows(any_dir, "clientes")
    )
    assert to_multiset(
        predict_order_cancellation(spark, relabelled_dir)
    ) == to_multiset(predictions_df)


@pytest.mark.parametrize(
    ("past_states", "answer"),
    [([], 0.5), (["Completado"], 0.0), (["Cancelado", "Enviado"], 1.0)],
)
def test_cancellation_model_falls_back_to_base_rate_when_a_class_is_missing(
    spark, tmp_path, past_states, answer
):
    training_orders = [
        {"pedido_id": n, "fecha_pedido": date(2024, 1, 1), "estado": s}
        for n, s in enumerate(past_states)
    ]
    data_dir = write_tables(
        tmp_path,
        pedidos=[*training_orders, {"pedido_id": 9, "fecha_pedido": date(2025, 1, 1)}],
    )
    assert predict_order_cancellation(spark, data_dir).first().probabilidad == answer


@pytest.mark.parametrize(
    ("tables", "allowed"), [("medium_dir", 1.0), ("large_dir", 0.8)]
)
def test_forecast_beats_prior_year_monthly_average(spark, request, tables, allowed):
    data_dir = request.getfixturevalue(tables)
    monthly_avg_sql = "SELECT sucursal_id, sum(total) / 12 FROM ventas WHERE year(fecha_venta) = 2023 GROUP BY 1"
    baseline = dict(sql_rows(data_dir, monthly_avg_sql))
    rows = forecast_branch_sales(spark, data_dir).collect()
    error = sum(abs(row.pronostico - float(row.ventas_reales)) for row in rows)
    assert error < allowed * sum(
        abs(baseline.get(row.sucursal_id, 0) - float(row.ventas_reales)) for row in rows
    )


def test_every_branch_gets_twelve_finite_forecasts_from_training_years_only(
    spark, any_dir, tmp_path
):
    forecast_df = forecast_branch_sales(spark, any_dir)
    actual_sales_sql = """
        SELECT s.sucursal_id, make_date(2024, m, 1) AS mes, coalesce(sum(total), 0) AS ventas_reales
        FROM (SELECT DISTINCT sucursal_id, unnest(range(1, 13)) AS m FROM ventas
              WHERE year(fecha_venta) BETWEEN 2020 AND 2023) s
        LEFT JOIN ventas v ON v.sucursal_id = s.sucursal_id AND year(fecha_venta) = 2024 AND month(fecha_venta) = m
        GROUP BY ALL"""
    assert_matches_sql(
        forecast_df.where("abs(pronostico) < 1e30").drop("pronostico"),
        any_dir,
        actual_sales_sql,
    )

    training_sales = [
        s for s in load_rows(any_dir, "ventas") if 2020 <= s["fecha_venta"].year < 2024
    ]
    training_dir = write_tables(tmp_path, ventas=training_sales)
    assert to_multiset(
        forecast_branch_sales(spark, training_dir).drop("ventas_reales")
    ) == to_multiset(forecast_df.drop("ventas_reales"))


def test_new_branch_does_not_bias_trend_or_seasonality(spark, tmp_path):
    branch_months = [
        (1, year, m) for year in range(2020, 2024) for m in range(1, 13)
    ] + [(2, 2023, 11), (2, 2023, 12)]
    constant_sales = [
        make_sale(n, f"{year}-{m:02d}-15", sucursal_id=branch_id)
        for n, (branch_id, year, m) in enumerate(branch_months)
    ]
    forecast_df = forecast_branch_sales(
        spark, write_tables(tmp_path, ventas=constant_sales)
    )
    assert [row.pronostico for row in forecast_df.collect()] == pytest.approx(
        [10.0] * 24
    )


def test_forecast_ignores_single_outlier_month(spark, tmp_path):
    constant_sales = [
        make_sale(100 * year + m, f"{year}-{m:02d}-15")
        for year in range(2020, 2024)
        for m in range(1, 13)
    ]
    data_dir = write_tables(
        tmp_path,
        ventas=[*constant_sales, make_sale(1, "2023-12-25", total=Decimal(5000))],
    )
    assert [
        row.pronostico for row in forecast_branch_sales(spark, data_dir).collect()
    ] == pytest.approx([10.0] * 12)


def test_segments_are_compact_and_assignments_match_nearest_centroid(spark, ample_dir):
    customers_pdf = segment_customers(spark, ample_dir).toPandas()
    log_rfm = np.log1p(
        customers_pdf[["recencia", "frecuencia", "gasto"]].to_numpy(float)
    )
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = customers_pdf["segmento"].to_numpy()
    assert set(labels) == set(range(5))

    squared_distances = np.stack(
        [
            ((features - features[labels == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ],
        axis=1,
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * (features**2).sum()
    )


def test_every_buyer_gets_a_segment(spark, any_dir):
    rfm_sql = """
        SELECT cliente_id, DATE '2025-01-01' - max(fecha_venta) AS recencia, count(*) AS frecuencia, sum(total) AS gasto
        FROM ventas WHERE year(fecha_venta) BETWEEN 2020 AND 2024 AND total > 0 GROUP BY 1"""
    segments_df = segment_customers(spark, any_dir).where("segmento BETWEEN 0 AND 4")
    assert_matches_sql(segments_df.drop("segmento"), any_dir, rfm_sql)


def test_identical_customers_share_a_segment(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ventas=[make_sale(n, "2024-01-01", cliente_id=n) for n in range(3)]
    )
    assert list(
        to_multiset(segment_customers(spark, data_dir).select("segmento")).values()
    ) == [3]


def purchases(data_dir: str, year_filter: str) -> dict[int, set[int]]:
    products_by_customer = defaultdict(set)
    purchases_sql = f"SELECT cliente_id, producto_id FROM ventas WHERE cantidad > 0 AND year(fecha_venta) {year_filter}"
    for customer, product in sql_rows(data_dir, purchases_sql):
        products_by_customer[customer].add(product)
    return products_by_customer


def test_recommendations_beat_popularity_baseline(spark, ample_dir):
    training_purchases = purchases(ample_dir, "< 2024")
    holdout_purchases = purchases(ample_dir, ">= 2024")
    buyer_counts = Counter(
        product for purchased in training_purchases.values() for product in purchased
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        c: set(islice((p for p in ranked_products if p not in purchased), 10))
        for c, purchased in training_purchases.items()
    }
    baseline_hits = sum(
        len(holdout_purchases[customer] & recommended)
        for customer, recommended in baseline.items()
    )
    hits = sum(
        row.producto_id in holdout_purchases[row.cliente_id]
        for row in recommend_products(spark, ample_dir).collect()
    )
    assert hits >= 1.2 * baseline_hits


def test_recommends_top_scoring_unpurchased_products(spark, any_dir):
    training_purchases = purchases(any_dir, "< 2024")
    category_by_product = defaultdict(
        lambda: None,
        {p["producto_id"]: p["categoria"] for p in load_rows(any_dir, "productos")},
    )
    buyer_counts = Counter(
        product for purchased in training_purchases.values() for product in purchased
    )
    category_counts = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )
    recommendations = defaultdict(list)
    for row in recommend_products(spark, any_dir).orderBy("posicion").collect():
        recommendations[row.cliente_id].append(row.producto_id)

    assert recommendations.keys() <= training_purchases.keys()
    for customer, purchased in training_purchases.items():
        category_affinity = Counter(
            category_by_product[product] for product in purchased
        )
        scores = {
            p: category_affinity[category_by_product[p]]
            * n
            / category_counts[category_by_product[p]]
            + n / buyer_counts.total()
            for p, n in buyer_counts.items()
            if p not in purchased
        }
        assert len(set(recommendations[customer])) == len(recommendations[customer])
        assert [scores[p] for p in recommendations[customer]] == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )


def test_anomalous_transfers_are_flagged_with_reasons(spark, tmp_path):
    rng, log = random.Random(1), []
    for n in range(400):
        common_fields = {
            "id": n,
            "transaccion_id": f"T{n}",
            "monto": Decimal(rng.randint(80, 120)),
            "estado": "COMMITTED",
            "timestamp_inicio": datetime(2025, 9, 1, 9)
            + timedelta(minutes=rng.randrange(120)),
        }
        log.append(
            {
                **common_fields,
                "sucursal": "Lima",
                "cuenta_id": 1,
                "tipo_operacion": "DEBITO",
            }
        )
        log.append(
            {
                **common_fields,
                "sucursal": "Cusco",
                "cuenta_id": 2,
                "tipo_operacion": "CREDITO",
            }
        )
    requests = make_transfer_requests(
        ("L1", "C1", 105), ("L1", "C1", 9000), ("L1", "A1", 100), ("A1", "C1", 5000)
    )
    requests += make_transfer_requests(
        ("L1", "C1", 100), first_seq=5, ts=datetime(2025, 11, 1, 3)
    )
    data_dir = write_tables(
        tmp_path,
        cuentas=accounts(L1=0, C1=0, A1=0),
        transacciones_log=log,
        solicitudes=requests,
    )

    flags = flag_unusual_transfers(spark, data_dir).orderBy("seq").collect()
    assert [row.motivos for row in flags] == [[], ["MONTO"], ["DESTINO"], [], ["HORA"]]
    assert [row.inusual for row in flags] == [False, True, True, False, True]


def test_inflated_amounts_raise_anomaly_rate(spark, medium_dir, tmp_path):
    def compute_anomaly_rate(data_dir: str) -> float:
        return np.mean(
            [row.inusual for row in flag_unusual_transfers(spark, data_dir).collect()]
        )

    normal_requests = [
        r for r in load_rows(medium_dir, "solicitudes") if 0 < (r["monto"] or 0) < 1e9
    ]
    inflated_requests = [{**r, "monto": r["monto"] * 100} for r in normal_requests]
    history_tables = {
        table: load_rows(medium_dir, table)
        for table in ("cuentas", "transacciones_log")
    }
    assert compute_anomaly_rate(medium_dir) < 0.05
    assert (
        compute_anomaly_rate(
            write_tables(tmp_path, solicitudes=inflated_requests, **history_tables)
        )
        > 0.7
    )


def test_every_request_is_scored_once(spark, any_dir):
    scored_df = flag_unusual_transfers(spark, any_dir).where(
        "probabilidad BETWEEN 0 AND 1 AND inusual IS NOT NULL"
    )
    assert_matches_sql(
        scored_df.select("seq"), any_dir, "SELECT DISTINCT seq FROM solicitudes"
    )
