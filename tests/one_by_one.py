"""Sequential reference implementations of the order-dependent jobs, used to verify the parallel versions."""

from collections import Counter, defaultdict
from itertools import count

from tests.support import load_rows


def load_opening_balances(data_dir: str) -> dict:
    return {
        account["numero_cuenta"]: account["saldo"]
        for account in load_rows(data_dir, "cuentas")
    }


def load_distinct_requests(data_dir: str) -> list[dict]:
    requests_by_seq = {
        request["seq"]: request for request in load_rows(data_dir, "solicitudes")
    }
    return [requests_by_seq[seq] for seq in sorted(requests_by_seq)]


def load_valid_transfers(data_dir: str) -> list[tuple]:
    balances = load_opening_balances(data_dir)
    return [
        (r["seq"], r["cuenta_origen"], r["cuenta_destino"], r["monto"])
        for r in load_distinct_requests(data_dir)
        if not r["cancelada"]
        and (r["monto"] or 0) > 0
        and {r["cuenta_origen"], r["cuenta_destino"]} <= balances.keys()
    ]


def post_transfers_serially(data_dir: str) -> tuple[list[tuple], dict]:
    balances = load_opening_balances(data_dir)
    outcomes = []
    for seq, source, destination, amount in load_valid_transfers(data_dir):
        has_sufficient_funds = balances[source] >= amount
        if has_sufficient_funds:
            balances[source] -= amount
            balances[destination] += amount
        outcomes.append((seq, has_sufficient_funds, balances[source]))
    return outcomes, balances


def retry_until_stable(data_dir: str) -> tuple[list[tuple], dict]:
    balances = load_opening_balances(data_dir)
    transfers = load_valid_transfers(data_dir)
    completion_attempts = {}
    for attempt in count(1):
        pending_credits = Counter()
        for seq, source, destination, amount in transfers:
            if seq not in completion_attempts and balances[source] >= amount:
                balances[source] -= amount
                pending_credits[destination] += amount
                completion_attempts[seq] = attempt
        if not pending_credits:
            return [
                (seq, seq in completion_attempts, completion_attempts.get(seq))
                for seq, *_ in transfers
            ], balances
        for account, amount in pending_credits.items():
            balances[account] += amount


def place_orders_serially(data_dir: str) -> tuple[list[tuple], dict]:
    products = load_rows(data_dir, "productos")
    stock = {p["producto_id"]: p["stock"] for p in products}
    prices = {
        p["producto_id"]: p["precio"]
        for p in products
        if None not in (p["precio"], p["stock"])
    }
    lines_by_order = defaultdict(list)
    for line in load_rows(data_dir, "detalle_pedidos"):
        lines_by_order[line["pedido_id"]].append(
            (line["producto_id"], line["cantidad"] or 0)
        )

    outcomes = []
    for order_id in sorted(
        o["pedido_id"]
        for o in load_rows(data_dir, "pedidos")
        if o["estado"] == "Pendiente"
    ):
        if not lines_by_order[order_id] or any(
            product_id not in prices or quantity <= 0
            for product_id, quantity in lines_by_order[order_id]
        ):
            continue
        demand = Counter()
        for product_id, quantity in lines_by_order[order_id]:
            demand[product_id] += quantity
        if all(
            stock[product_id] >= quantity for product_id, quantity in demand.items()
        ):
            stock |= {
                product_id: stock[product_id] - quantity
                for product_id, quantity in demand.items()
            }
            outcomes.append(
                (
                    order_id,
                    "CONFIRMADO",
                    sum(
                        prices[product_id] * quantity
                        for product_id, quantity in demand.items()
                    ),
                )
            )
        else:
            outcomes.append((order_id, "SIN_STOCK", None))
    return outcomes, stock


def mutually_reachable(edges: list[tuple]) -> dict:
    """Map each node to its strongly connected component, including the node itself."""
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    reachable = {}
    for node in {endpoint for edge in edges for endpoint in edge}:
        reachable[node], frontier = {node}, {node}
        while (
            frontier := {
                neighbor for source in frontier for neighbor in successors[source]
            }
            - reachable[node]
        ):
            reachable[node] |= frontier
    return {
        node: {other for other in visited if node in reachable[other]}
        for node, visited in reachable.items()
    }
