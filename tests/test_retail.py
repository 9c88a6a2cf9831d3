import random
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from quipuline.plans.retail import (
    customer_intake,
    customer_reports,
    generate,
    loading,
    orders,
    product_reports,
    sql,
)
from quipuline.sources.outputs import OutputFolder
from tests import one_by_one
from tests.support import (
    TODAY,
    assert_matches_sql,
    to_multiset,
    data_files,
    stopped_at_publication,
    write_tables,
)


@pytest.fixture(scope="module")
def generated_dir(spark, tmp_path_factory) -> str:
    """Generate the default retail database and return its data directory."""
    data_dir = tmp_path_factory.mktemp("generated")
    generate.write_retail_database(spark, str(data_dir / "out"))
    for table in loading.RETAIL_TABLES:
        OutputFolder(spark, str(data_dir / "out")).read(table).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


def test_reports_on_generated_database_match_hand_calculated_values(
    spark, generated_dir
):
    assert (
        customer_reports.count_city_customers(spark, generated_dir).first()[0] == 2000
    )
    assert (
        customer_reports.active_customers(spark, generated_dir)
        .select("email")
        .distinct()
        .count()
        == 1000
    )
    assert to_multiset(
        customer_reports.orders_per_customer(spark, generated_dir).select(
            "total_pedidos"
        )
    ) == {(5,): 2000}
    assert customer_reports.order_line_report(spark, generated_dir).count() == 30_000
    assert customer_reports.big_spenders(spark, generated_dir).count() == 2580
    assert (
        product_reports.top_products_by_city_month(spark, generated_dir).count() == 93
    )

    ranking = customer_reports.rank_customers(spark, generated_dir).collect()
    assert [row.ranking for row in ranking] == [1 + n // 20 * 20 for n in range(2000)]
    assert (ranking[0].total_compras, ranking[-1].total_compras) == (
        Decimal("3266.55"),
        Decimal("321.30"),
    )


def test_generated_database_loads_without_rejected_rows(spark, generated_dir):
    assert all(
        row.leidas == row.cargadas
        for row in loading.load_retail_tables(spark, generated_dir).collect()
    )


def test_top_products_report_respects_parameters_and_is_sorted(spark, generated_dir):
    report_df = product_reports.top_products_by_city_month(
        spark, generated_dir, date(2025, 10, 1), "Enviado", ranks=2
    )
    keys = [(row.ciudad, row.mes, row.rank_ventas) for row in report_df.collect()]
    assert keys == sorted(keys)
    assert {rank for *_, rank in keys} == {1, 2}
    assert min(month for _, month, _ in keys) == date(2025, 10, 1)


@pytest.mark.parametrize(
    "second_name", ["Olla", "Vaso 5"], ids=["an id twice", "an id with two names"]
)
def test_product_sales_are_exact_with_nulls_shared_names_and_duplicate_ids(
    spark, tmp_path, any_task_size, second_name
):
    rng = random.Random(1)
    customer_cities = [
        (1, "Lima"),
        (2, "Lima"),
        (2, "Lima"),
        (3, "Lima"),
        (3, "lima"),
        (4, None),
        (None, "Cusco"),
    ]
    product_names = [
        (1, "Olla"),
        (2, None),
        (3, "Olla"),
        (4, None),
        (5, "Olla"),
        (5, second_name),
        (None, "Olla"),
    ]
    product_names += [
        (product_id, f"Vaso {product_id // 2}") for product_id in range(10, 60)
    ]
    order_headers = [
        dict(
            pedido_id=n,
            cliente_id=n % 6 or None,
            fecha_pedido=date(2024, 1 + n // 12, 5),
            estado="Completado",
        )
        for n in [*range(24), 1]
    ]
    values_by_column = {
        "pedido_id": [None, *range(25)],
        "producto_id": [None, *[1, 2] * 15, *range(3, 6), *range(10, 62)],
        "cantidad": [None, -1, 1, 1, 2],
        "precio_unitario": [None, *[Decimal("0.10"), Decimal("99999999.99")] * 3],
    }
    data_dir = write_tables(
        tmp_path,
        clientes=[
            {"cliente_id": customer_id, "ciudad": city}
            for customer_id, city in customer_cities
        ],
        pedidos=order_headers,
        detalle_pedidos=[
            {column: rng.choice(values) for column, values in values_by_column.items()}
            for _ in range(200)
        ],
        productos=[
            {"producto_id": product_id, "nombre_producto": name}
            for product_id, name in product_names
        ],
    )
    assert_matches_sql(
        product_reports.monthly_product_sales(spark, data_dir),
        data_dir,
        sql.MONTHLY_PRODUCT_SALES,
    )
    assert_matches_sql(
        product_reports.top_products_by_city_month(spark, data_dir),
        data_dir,
        sql.TOP_PRODUCTS_BY_CITY_MONTH,
    )


@pytest.mark.parametrize("method", customer_reports.JOIN_STRATEGIES)
def test_join_strategy_does_not_change_results(spark, odd_dir, method):
    report_df = customer_reports.order_line_report(spark, odd_dir, join_method=method)
    assert_matches_sql(report_df, odd_dir, sql.ORDER_LINE_REPORT)


def test_customer_quarantine_cascades_to_orders_and_order_lines(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path,
        clientes=[
            {"cliente_id": 1, "ciudad": "c" * 51},
            {"cliente_id": 2, "nombre": "😀" * 100},
        ],
        pedidos=[
            {"pedido_id": 1, "cliente_id": 1},
            {"pedido_id": 2, "cliente_id": 2},
            {"pedido_id": 3},
        ],
        detalle_pedidos=[
            {"detalle_id": 1, "pedido_id": 1},
            {"detalle_id": 2, "pedido_id": 2},
        ],
    )
    with stopped_at_publication():
        loading.load_retail_tables(spark, data_dir, out)
    loading.load_retail_tables(spark, data_dir, out)
    report_df = loading.load_retail_tables(spark, data_dir, out)

    assert_matches_sql(report_df, data_dir, sql.LOAD_COUNTS)
    folder = OutputFolder(spark, out)
    reasons = [
        [row.motivo for row in folder.read(f"{t}_cuarentena").collect()]
        for t in loading.RETAIL_TABLES
    ]
    assert reasons == [
        ["DEMASIADO_ANCHO: ciudad"],
        [],
        ["HUERFANA: cliente_id"],
        ["HUERFANA: pedido_id"],
    ]


def test_clustered_files_are_sorted_with_non_overlapping_key_ranges(
    spark, odd_dir, out
):
    clustered_df = loading.cluster_orders(spark, odd_dir, out)
    assert_matches_sql(clustered_df.drop("archivo"), odd_dir, "FROM pedidos")

    keys_by_file = defaultdict(list)
    for path in data_files(out):
        for row in pq.ParquetFile(path).read().to_pylist():
            keys_by_file[path].append(
                [(row[c] is None, row[c]) for c in ("cliente_id", "fecha_pedido")]
            )
    assert len(keys_by_file) == clustered_df.select("archivo").distinct().count() >= 4
    assert all(keys == sorted(keys) for keys in keys_by_file.values())
    sorted_ranges = sorted(keys_by_file.values(), key=lambda keys: (keys[0], keys[-1]))
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(sorted_ranges))


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (customer_intake.append_new_customers, sql.CUSTOMERS_AFTER_APPEND),
        (customer_intake.merge_customer_changes, sql.CUSTOMERS_AFTER_MERGE),
    ],
    ids=["append", "merge"],
)
def test_customer_ingestion_is_idempotent_across_interruptions_and_reruns(
    spark, odd_dir, out, job, expected
):
    with stopped_at_publication():
        job(spark, odd_dir, out)
    job(spark, odd_dir, out)
    assert_matches_sql(job(spark, odd_dir, out), odd_dir, expected)

    rejected_rows = (
        OutputFolder(spark, out).read(customer_intake.REJECTED_RECORDS).collect()
    )
    assert len(rejected_rows) == len({row.entrada_id for row in rejected_rows})
    assert {row.motivo.split(":")[0] for row in rejected_rows} == {
        "NO_ES_OBJETO_JSON",
        "VALOR_INVALIDO",
        "DEMASIADO_ANCHO",
    }


def test_deleted_customer_is_not_reinserted_and_id_is_not_reused(spark, tmp_path, out):
    records = [
        {
            "entrada_id": 1,
            "ts": TODAY,
            "operacion": "ALTA",
            "datos": '{"nombre": "first"}',
        },
        {"entrada_id": 2, "ts": TODAY, "operacion": "BAJA", "cliente_id": 1},
    ]
    first_batch_dir = write_tables(tmp_path / "monday", clientes_entrada=records)
    customer_intake.append_new_customers(spark, first_batch_dir, out)
    customer_intake.merge_customer_changes(spark, first_batch_dir, out)

    records.append(
        {
            "entrada_id": 3,
            "ts": TODAY,
            "operacion": "ALTA",
            "datos": '{"nombre": "second"}',
        }
    )
    second_batch_dir = write_tables(tmp_path / "tuesday", clientes_entrada=records)
    customers_df = customer_intake.append_new_customers(spark, second_batch_dir, out)
    assert to_multiset(
        customers_df.select("cliente_id", "nombre", "activo")
    ) == to_multiset([(2, "second", True)])


def write_retail_tables(data_dir, *baskets: dict[int, int]) -> str:
    """Write five products and one pending order per basket (a mapping of product ID to quantity)."""
    catalogue = [(2500, 15), (45, 50), (180, 30), (800, 10), (120, 20)]
    order_lines = [
        (order_id, *item)
        for order_id, basket in enumerate(baskets, 1)
        for item in basket.items()
    ]
    return write_tables(
        data_dir,
        productos=[
            {"producto_id": n, "precio": Decimal(p), "stock": s}
            for n, (p, s) in enumerate(catalogue, 1)
        ],
        pedidos=[
            {"pedido_id": n + 1, "estado": "Pendiente"} for n in range(len(baskets))
        ],
        detalle_pedidos=[
            {
                "detalle_id": n,
                "pedido_id": order_id,
                "producto_id": product_id,
                "cantidad": quantity,
            }
            for n, (order_id, product_id, quantity) in enumerate(order_lines)
        ],
    )


def read_stored_stock(spark, output_dir) -> dict:
    return {
        row.producto_id: row.stock
        for row in OutputFolder(spark, output_dir).read("productos").collect()
    }


def test_order_placement_is_atomic_and_idempotent(spark, tmp_path, out):
    data_dir = write_retail_tables(tmp_path, {1: 1, 2: 2, 3: 1}, {5: 1, 4: 11})
    with stopped_at_publication():
        orders.place_orders(spark, data_dir, out)
    assert OutputFolder(spark, out).names == []
    orders.place_orders(spark, data_dir, out)

    assert to_multiset(orders.place_orders(spark, data_dir, out)) == to_multiset(
        [(1, 3, "CONFIRMADO", 2770), (2, 2, "SIN_STOCK", None)]
    )
    assert read_stored_stock(spark, out) == {1: 14, 2: 48, 3: 29, 4: 10, 5: 20}
    folder = OutputFolder(spark, out)
    assert to_multiset(
        folder.read(orders.CONFIRMED_LINES).select("subtotal")
    ) == to_multiset([(2500,), (90,), (180,)])
    confirmed_df = folder.read("pedidos_confirmados")
    assert to_multiset(
        confirmed_df.select("pedido_id", "total", "estado")
    ) == to_multiset([(1, 2770, "CONFIRMADO")])
    assert to_multiset(
        folder.read("pedidos_rechazados").select("pedido_id", "motivo")
    ) == to_multiset([(2, "SIN_STOCK")])


def test_only_serial_placement_releases_stock_from_rejected_orders(spark, tmp_path):
    data_dir = write_retail_tables(tmp_path, {4: 8, 5: 21}, {4: 8})
    assert (
        orders.place_orders(spark, data_dir)
        .filter("resultado = 'CONFIRMADO'")
        .isEmpty()
    )
    assert to_multiset(orders.place_orders_serially(spark, data_dir)) == to_multiset(
        [(1, "SIN_STOCK", None), (2, "CONFIRMADO", 6400)]
    )


def test_serial_placement_matches_reference_implementation(
    spark, any_dir, any_task_size, out
):
    expected_outcomes, expected_stock = one_by_one.place_orders_serially(any_dir)
    assert to_multiset(
        orders.place_orders_serially(spark, any_dir, out)
    ) == to_multiset(expected_outcomes)
    assert read_stored_stock(spark, out) == expected_stock


@pytest.mark.parametrize(
    ("job", "operation"),
    [
        (customer_intake.append_new_customers, "ALTA"),
        (customer_intake.merge_customer_changes, "CAMBIO"),
    ],
)
def test_requires_well_formed_json_object_and_validates_only_schema_fields(
    spark, tmp_path, job, operation
):
    # Synthetic edge-case and malformed payloads.
    valid_payloads = [
        '{"nombre":"A","x":1,"x":2}',
        '{"nombre":"B","x":{"y":1,"y":2}}',
        '{"nombre":7,"nombre":"C"}',
    ]
    invalid_payloads = [
        '{"nombre":"D"},"end of payload"',
        '{"nombre":"E"}]',
        '{"nombre":"F","email":{"y":1,"y":2}}',
    ]
    records = [
        {
            "entrada_id": n,
            "ts": TODAY,
            "operacion": operation,
            "cliente_id": n,
            "datos": payload,
        }
        for n, payload in enumerate(valid_payloads + invalid_payloads)
    ]
    assert to_multiset(
        job(spark, write_tables(tmp_path, clientes_entrada=records)).select("nombre")
    ) == to_multiset(zip("ABC"))
