"""Running sums within groups of any size.

Rows are ordered by a random 64-bit key. The leading bits of the key name a
cell, a range of keys; a small table of sums per cell gives each cell its
offset, and rows are only sorted within their cell. A group that holds a third
of all rows is so spread over thousands of cells and many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Leading bits of the key that name a cell: 4,096 cells a group.
CELL_BITS = 12


def cell_offsets(rows: DataFrame, group: str, key: str, amount: Column) -> DataFrame:
    """group, cell and ``offset``, the sum of ``amount`` in the group's earlier cells."""
    cells = rows.groupBy(group, _cell(key).alias("cell")).agg(F.sum(amount).alias("cell_sum"))
    earlier = Window.partitionBy(group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    return cells.select(group, "cell", F.coalesce(F.sum("cell_sum").over(earlier), F.lit(0)).alias("offset"))


def add_sums_before(rows: DataFrame, offsets: DataFrame, group: str, key: str, amount: Column,
                    ties: list[str], name: str = "before") -> DataFrame:
    """``rows`` with the sum of ``amount`` over the rows before it in its group
    and with the further columns of ``offsets``. ``ties`` orders equal keys.
    """
    inside = (Window.partitionBy(group, "cell").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1))
    summed = rows.withColumn("cell", _cell(key)).withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    right = offsets.withColumnsRenamed({group: "_group", "cell": "_cell"})
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("cell") == F.col("_cell"))
    return (summed.join(right, same).withColumn(name, (F.col("offset") + F.col("_inside")).cast("long"))
            .drop("_group", "_cell", "_inside", "cell", "offset"))


def _cell(key: str) -> Column:
    return F.shiftright(F.col(key), 64 - CELL_BITS)
