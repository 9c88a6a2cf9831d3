import pytest
from pyspark.sql.functions import asc, col, lit

from quipuline.operators import changes, checks
from quipuline.operators.relational import filter_like, top_n_per_group, join_null_safe
from quipuline.sources.tables import create_literal_table
from tests.support import to_multiset


def test_update_uses_original_values_and_skips_null_conditions(spark):
    df = create_literal_table(spark, [(1, 2), (5, 3), (None, 4)], "a int, b int")
    swapped_df = changes.update_where(
        df, col("a") < col("b"), {"a": col("b"), "b": col("a")}
    )
    assert to_multiset(swapped_df) == to_multiset([(2, 1), (5, 3), (None, 4)])


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    target_df = create_literal_table(
        spark, [(1, "a", False, 5)], "id bigint, name string, active boolean, stock int"
    )
    new_df = create_literal_table(spark, [(2, None)], "id int, name string")
    appended_df = changes.append_rows(
        target_df, new_df, {"name": "unnamed", "active": True}
    )
    assert to_multiset(appended_df) == to_multiset(
        [(1, "a", False, 5), (2, None, True, None)]
    )
    with pytest.raises(ValueError, match="colour"):
        changes.append_rows(target_df, new_df.withColumn("colour", lit("red")))


def test_deltas_are_summed_per_key_and_unknown_keys_are_ignored(spark):
    stock_df = create_literal_table(
        spark, [(1, 10), (2, 7), (3, None)], "id int, stock int"
    )
    deltas_df = create_literal_table(
        spark, [(1, -3), (1, -2), (1, 4), (3, 1), (9, 5)], "id int, delta int"
    )
    result_df = changes.apply_deltas(stock_df, deltas_df, ["id"], "stock")
    assert to_multiset(result_df) == to_multiset(
        [(1, 9, 5, 4, 2, 3), (2, 7, 0, 0, 0, 0), (3, None, 0, 1, 0, 1)]
    )


def test_delete_discards_existing_row_and_earlier_changes(spark):
    target_df = create_literal_table(
        spark,
        [(key, "old", "old") for key in (1, 2, 3, 4)],
        "id int, a string, b string",
    )
    change_log = [
        (1, 1, False, ["a"], None, None),
        (2, 2, False, ["b"], None, "lost"),
        (2, 3, True, None, None, None),
        (2, 4, False, ["a"], "new", None),
        (3, 5, True, None, None, None),
        (8, 6, False, [], None, None),
        (9, 7, True, None, None, None),
    ]
    change_log = create_literal_table(
        spark,
        change_log,
        "id int, n int, removed boolean, fields array<string>, a string, b string",
    )
    merged_df = changes.merge_changes(
        target_df, change_log, "id", "n", {"b": "default"}
    )
    assert to_multiset(merged_df) == to_multiset(
        [
            (1, None, "old"),
            (2, "new", "default"),
            (4, "old", "old"),
            (8, None, "default"),
        ]
    )


def test_snapshot_comparison_is_null_safe(spark):
    before_df = create_literal_table(
        spark,
        [(1, None), (2, None), (3, "a"), (4, "gone"), (5, "a")],
        "id int, v string",
    )
    after_df = create_literal_table(
        spark, [(1, None), (2, "a"), (3, None), (5, "a"), (6, None)], "id int, v string"
    )
    assert to_multiset(
        changes.count_changes(before_df, after_df, ["id"])
    ) == to_multiset([(1, 2, 1, 2)])


def test_nulls_pass_rule_unique_and_foreign_key_checks(spark):
    df = create_literal_table(
        spark, [(1, None), (2, None), (3, -1), (4, -1), (5, 1)], "id int, v int"
    )
    assert to_multiset(
        checks.check_rules(df, {"positive": col("v") > 0}).select("id")
    ) == to_multiset([(3,), (4,)])
    assert to_multiset(checks.check_unique(df, ["v"])) == to_multiset([(-1, 2)])
    assert to_multiset(
        checks.check_foreign_key(df, df, {"v": "id"}).select("id")
    ) == to_multiset([(3,), (4,)])
    assert to_multiset(checks.check_not_null(df, "id", ["v"])) == to_multiset(
        [(1, "v"), (2, "v")]
    )


def test_filter_like_returns_one_row_per_matching_pattern(spark):
    texts_df = create_literal_table(
        spark, [("50%",), ("5\n0",), (None,)], "text string"
    )
    result_df = filter_like(
        texts_df, "text", {"three": "___", "percent": r"%\%"}, "pattern"
    )
    assert to_multiset(result_df) == to_multiset(
        [("50%", "three"), ("50%", "percent"), ("5\n0", "three")]
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(spark, count):
    df = spark.range(30_000).withColumn("key", col("id") % 2)
    result_df = top_n_per_group(df, ["key"], [asc("id")], count, "position")
    assert to_multiset(result_df) == to_multiset(
        (n, n % 2, n // 2 + 1) for n in range(2 * count)
    )


def test_null_keys_match_in_a_null_safe_join(spark):
    left_df = create_literal_table(spark, [(None, "l"), (1, "m")], "key int, a string")
    right_df = create_literal_table(spark, [(None, "r")], "key int, b string")
    assert to_multiset(
        join_null_safe(left_df, right_df, ["key"], "left")
    ) == to_multiset([(None, "l", "r"), (1, "m", None)])
