from datetime import timedelta

from quipuline.plans.quality import duplicates
from tests.support import TODAY, to_multiset, make_sale, write_tables


def test_flags_identical_sales_within_time_window_as_duplicates(spark, tmp_path):
    offsets_by_id = {1: 0, 2: 10, 3: 20, 4: 31}
    identical_sales = [
        make_sale(n, "2024-01-01", created_at=TODAY + timedelta(seconds=s))
        for n, s in offsets_by_id.items()
    ]
    other_sales = [
        make_sale(5, "2024-01-01", created_at=TODAY, vendedor_id=2),
        make_sale(6, "2024-01-01"),
    ]
    duplicates_df = duplicates.find_repeated_sales(
        spark, write_tables(tmp_path, ventas=identical_sales + other_sales)
    )
    assert to_multiset(duplicates_df.select("id", "repite_a")) == to_multiset(
        [(2, 1), (3, 2)]
    )


def test_matches_ids_at_edit_distance_one_unless_ambiguous(spark, tmp_path):
    # Synthetic transaction IDs with deliberate typos.
    typos = [("added", "added_"), ("dropped", "ropped"), ("changed", "chanqed")]
    unmatched = [("swapped", "sawpped"), ("choice", "choice1"), ("other", "choice2")]
    legs = [
        leg for pair in typos + unmatched for leg in zip(pair, ["DEBITO", "CREDITO"])
    ]
    common_fields = {"sucursal": "Lima", "monto": 5, "timestamp_inicio": TODAY}
    log = [
        {"id": n, "transaccion_id": txn_id, "tipo_operacion": op_type, **common_fields}
        for n, (txn_id, op_type) in enumerate(legs)
    ]
    matches_df = duplicates.find_mistyped_transactions(
        spark, write_tables(tmp_path, transacciones_log=log)
    )
    assert to_multiset(matches_df.drop("monto")) == to_multiset(typos)
