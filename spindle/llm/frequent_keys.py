"""Joins whose keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds more than one in this many rows, so there are fewer frequent keys than this.
SHARE = 1000


def join_counted(rows: DataFrame, groups: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key and in ``n`` the key's number of rows.

    ``total`` is the number of rows. Those of frequent keys stay where they are and meet a
    broadcast of fewer than 1,000 groups; all others are matched by a shuffle in which no
    key is large. Both inputs are read twice, so they should be written tables. Rows with a
    null key are dropped, as in any inner join.
    """
    often = F.col("n") * SHARE > total
    frequent = F.broadcast(groups.where(often).drop("n"))
    others = rows.join(F.broadcast(groups.where(often).select(*keys)), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(others.join(groups.where(~often).drop("n").hint("merge"), keys))
