"""Range joins on equal keys and timestamps within a tolerance."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, lit, sequence

from quipuline.functions.times import MICROSECOND, epoch_micros, micros_between

CELL_WIDTH_MULTIPLIER = 4


def join_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join rows with equal ``keys`` whose timestamps differ by at most ``tolerance`` in either direction.

    Timestamps are binned into cells a few times wider than the tolerance, and the cell is added to the join
    key. Each row is compared against only one or two cells, and a hot key is spread across tasks by cell.
    """
    tolerance_micros = tolerance // MICROSECOND

    def get_cell(time_col: str, offset_micros: int = 0) -> Column:
        cell_width = lit(max(CELL_WIDTH_MULTIPLIER * tolerance_micros, 1))
        return call_function(
            "div", epoch_micros(col(time_col)) + offset_micros, cell_width
        )

    right_cells = explode(
        sequence(
            get_cell(right_time, -tolerance_micros),
            get_cell(right_time, tolerance_micros),
        )
    )
    pairs = left.withColumn("_cell", get_cell(left_time)).join(
        right.withColumn("_cell", right_cells), [*keys, "_cell"]
    )
    diff_micros = F.abs(micros_between(col(left_time), col(right_time)))
    return pairs.filter(diff_micros <= tolerance_micros).drop("_cell")
