"""Small edge-case tables with nulls, extreme values, ties, near matches and key skew (one key has a third of the rows).

All names, accounts and corrupted payloads are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

START = datetime(2025, 10, 31, 23, 58)
NAMES = [
    "Ana",
    "ana",
    "Ana ",
    "",
    "Ñu",
    "Ñu",
    "￮",
    "😀",
    "😀" * 100,
    "x" * 101,
    "dos\nlíneas",
]
BRANCHES = ["Lima", "Cusco", "Arequipa", "lima", "Ñaña/Sur=1", ""]
BOUNDARY_DAYS = [
    *(
        "2000-02-29",
        "2019-12-31",
        "2020-01-01",
        "2020-12-31",
        "2022-12-31",
        "2023-01-01",
        "2023-05-31",
    ),
    *(
        "2023-06-01",
        "2023-08-31",
        "2023-09-01",
        "2023-12-25",
        "2023-12-31",
        "2024-01-01",
        "2024-01-02",
    ),
    *("2024-12-31", "2025-01-01", "2025-01-31", "2025-02-01"),
]
INVALID_JSON_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    '{"nombre": "cut',
    "{'nombre': 'a'}",
    "{} {}",
    "{}] x",
]
FIELD_VALUES = {
    "nombre": [*NAMES, None, 7, {"a": 1}],
    "email": ["a@example.test", "", None, "b@example.test", True],
    "ciudad": ["Lima", "Cusco", "c" * 50, "c" * 51, None],
    "fecha_registro": [
        "2024-02-29",
        "2025-10-27",
        "2025-10-28",
        None,
        "2025-02-30",
        "2025-1-1",
        "2025-01-01\n",
    ],
    "activo": [True, False, True, False, None, "true", 1],
    "nota": ["ignored", [1, 2]],
}


class RandomDataGenerator(random.Random):
    def hot(self, values):
        """Sample with skew: return the first value with probability 1/3, otherwise choose uniformly from all values."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def maybe(self, value):
        return None if self.random() < 0.07 else value

    def some(self, *values):
        return self.maybe(self.hot(values))

    def ids(self, count):
        return self.sample([-5, 0, *range(1, count), 2**31, 2**40, 2**40 + 1], count)

    def money(self, precision):
        if self.random() < 0.15:
            return Decimal(
                self.choice(
                    [
                        "0",
                        "-0.01",
                        "-7.50",
                        "0.05",
                        "500.00",
                        "9" * (precision - 2) + ".99",
                    ]
                )
            )
        return Decimal(self.choice([10, 20, 50, 80, 100, 501]))

    def day(self):
        return date.fromisoformat(self.choice(BOUNDARY_DAYS))

    def moment(self):
        return START + timedelta(
            seconds=5 * self.randrange(self.choice([30, 600])),
            microseconds=self.hot([0, 0, 1]),
        )

    def delivered_again(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5) + [rows[0]] * 20


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    return {**_make_retail_tables(rng), **_make_bank_tables(rng)}


def _make_customer_payload(rng: RandomDataGenerator) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(INVALID_JSON_PAYLOADS)
    fields = {
        name: rng.choice(values)
        for name, values in FIELD_VALUES.items()
        if rng.random() < 0.4
    }
    return json.dumps(fields, ensure_ascii=rng.random() < 0.5)


def _make_retail_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    customer_ids = [5000, *rng.ids(40)]
    product_ids = rng.ids(20)
    order_ids = rng.ids(200)
    customers = [
        {
            "cliente_id": key,
            "nombre": rng.some(*NAMES),
            "email": rng.some(
                "a@example.test", "", "A@example.test", f"{key}@example.test"
            ),
            "ciudad": rng.some("Lima", "Lima", "lima", "Lima ", "Cusco", "c" * 51),
            "fecha_registro": rng.maybe(rng.day()),
            "activo": rng.some(True, False),
        }
        for key in customer_ids
    ]
    customer_changes = [
        {
            "entrada_id": key,
            "ts": rng.moment(),
            "operacion": rng.some("CAMBIO", "ALTA", "ALTA", "CAMBIO", "BAJA", "alta"),
            "cliente_id": rng.some(*customer_ids[:20], 777, 778),
            "datos": _make_customer_payload(rng),
        }
        for key in rng.ids(300)
    ]
    products = [
        {
            "producto_id": key,
            "nombre_producto": rng.maybe(rng.choice(NAMES)),
            "categoria": rng.some("Ropa", "ropa", "", "c" * 51),
            "precio": rng.maybe(rng.money(10)),
            "stock": rng.some(12, 5, 30, 0, -3, 2**31 - 1),
        }
        for key in product_ids
    ]
    orders = [
        {
            "pedido_id": key,
            "cliente_id": rng.some(*customer_ids, 777),
            "fecha_pedido": rng.maybe(rng.day()),
            "total": rng.maybe(rng.money(10)),
            "estado": rng.some(
                "Pendiente", *["Completado"] * 5, "Cancelado", "pendiente", "e" * 21
            ),
        }
        for key in order_ids
    ]
    order_lines = [
        {
            "detalle_id": key,
            "pedido_id": rng.some(*order_ids, 777),
            "producto_id": rng.some(*product_ids, 777),
            "cantidad": rng.some(*[1, 2, 3, 4] * 6, 0, -1, 2**31 - 1),
            "precio_unitario": rng.maybe(rng.money(10)),
        }
        for key in rng.ids(700)
    ]
    sales = [
        {
            "id": key,
            "fecha_venta": rng.day(),
            "cliente_id": rng.hot([*customer_ids, 777]),
            "producto_id": rng.hot([*product_ids, 777]),
            "cantidad": rng.hot([1, 2, 0, -1, 2**31 - 1]),
            "precio_unitario": rng.money(18),
            "total": rng.money(12),
            "sucursal_id": rng.hot([1, 2, 3, 2**40]),
            "vendedor_id": rng.randrange(300),
            "created_at": rng.maybe(
                datetime.fromisoformat(
                    f"{rng.choice(BOUNDARY_DAYS[9:])} 23:59:59.999999"
                )
            ),
        }
        for key in rng.ids(1200)
    ]
    return {
        "clientes": customers,
        "clientes_entrada": rng.delivered_again(customer_changes),
        "productos": products,
        "pedidos": orders,
        "detalle_pedidos": order_lines,
        "ventas": sales,
    }


def _make_bank_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    account_numbers = [*(f"N-{n}" for n in range(14)), "n-1", "", "😀", "￮"]
    accounts = [
        {
            "numero_cuenta": account_number,
            "sucursal": BRANCHES[n % len(BRANCHES)],
            "id": n // len(BRANCHES),
            "titular": rng.choice(NAMES),
            "saldo": Decimal(
                1500
                if n == 0
                else rng.choice(["0", "100", "100", "350.05", "9999999999999.99"])
            ),
            "ultima_modificacion": rng.maybe(START),
            "version": rng.some(1, 0, 2**31 - 1),
        }
        for n, account_number in enumerate(account_numbers)
    ]

    def make_transfer_fields() -> dict:
        destination = rng.hot(accounts[1:] + accounts[:1])
        return {
            "cuenta_origen": rng.some(*account_numbers, "N-1 ", "n" * 21),
            "cuenta_destino": rng.some(*[destination["numero_cuenta"]] * 9, "unknown"),
            "db_destino": rng.some(
                destination["sucursal"].lower(),
                *[destination["sucursal"].upper()] * 5,
                "lima ",
            ),
        }

    def make_saga_payload() -> str | None:
        fields = {
            **make_transfer_fields(),
            "monto": rng.some(50, 20.005, 80.5, 0, -1, "50", 1e15),
        }
        return (
            rng.choice(INVALID_JSON_PAYLOADS)
            if rng.random() < 0.1
            else json.dumps(fields)
        )

    transfer_requests = [
        {
            "seq": key,
            "ts": rng.moment(),
            **make_transfer_fields(),
            "monto": rng.maybe(rng.money(15)),
            "cancelada": rng.some(*[False] * 9, True),
        }
        for key in rng.ids(400)
    ]
    transaction_ids = [f"T-{n}" for n in range(120)]
    transaction_log = [
        {
            "id": key,
            "sucursal": branch,
            "transaccion_id": rng.hot(transaction_ids[:110]),
            "cuenta_id": rng.some(0, 1, 2, 9),
            "tipo_operacion": rng.maybe(
                rng.choice([*["DEBITO", "CREDITO"] * 5, "debito"])
            ),
            "monto": rng.some(Decimal(10), Decimal(10), rng.money(15)),
            "estado": rng.some(
                "COMMITTED",
                "COMMITTED",
                "PREPARED",
                "PREPARED",
                "ABORTED",
                "PENDING",
                "committed",
            ),
            "timestamp_inicio": rng.maybe(rng.moment()),
            "timestamp_final": rng.maybe(rng.moment()),
            "descripcion": rng.some(
                "a\nSIN FONDOS 2%",
                "Env😀o\nlote\n7",
                "Envío lote 7",
                "Envío lote 7\n",
                "2",
            ),
        }
        for branch in BRANCHES
        for key in rng.ids(80)
    ]
    two_phase_commit_control = [
        {
            "transaccion_id": transaction_id,
            "sucursal": branch,
            "estado_global": rng.some(
                "PREPARANDO", "CONFIRMADA", "ABORTADA", "INICIADA"
            ),
            "votos_commit": rng.some(1, 1, 0, 2, 2**31 - 1),
            "votos_abort": rng.some(0, 0, 1, -1),
        }
        for transaction_id in transaction_ids
        for branch in rng.sample(BRANCHES, rng.hot([2, 2, 0, 1, 3]))
    ]
    saga_ids = [*(f"S-{n}" for n in range(150)), "S-😀", "S-￮"]
    saga_orders = [
        {
            "orden_id": saga_id,
            "estado": rng.some(
                "COMPENSANDO", "COMPLETADA", "FALLIDA", "COMPENSADA", "EN PROGRESO"
            ),
            "datos": make_saga_payload(),
            "timestamp_inicio": rng.maybe(rng.moment()),
        }
        for saga_id in saga_ids
    ]
    saga_steps = [
        {
            "id": key,
            "orden_id": rng.some(*saga_ids, "unknown"),
            "numero_paso": rng.some(2, 1, 1, 3, 3, 4),
            "estado": rng.some(
                "EJECUTADO",
                "EJECUTADO",
                "FALLIDO",
                "FALLIDO",
                "COMPENSADO",
                "PENDIENTE",
            ),
            "timestamp_ejecucion": rng.maybe(rng.moment()),
        }
        for key in rng.ids(900)
    ]
    return {
        "cuentas": accounts,
        "solicitudes": rng.delivered_again(transfer_requests),
        "transacciones_log": transaction_log,
        "control_2pc": two_phase_commit_control,
        "saga_ordenes": saga_orders,
        "saga_pasos": saga_steps,
    }
