"""Joins that hold when a few keys have most rows, and inputs whose column names may clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_uneven(rows: DataFrame, table: DataFrame, key: str, uses: str = "uses") -> DataFrame:
    """Join ``rows`` to the one row of ``table`` with their ``key``; ``uses`` tells how many rows have it.

    Keys with over a thousandth of all rows are fewer than a thousand, so these are broadcast and
    their rows stay where they are.  Only the rows of all other keys are shuffled.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    common = F.col(uses) * SHARE > total
    hot = table.where(common).drop(uses)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(table.where(~common).drop(uses), key))


class Apart:
    """A table under column names of its own, so that an operator's columns can't clash with them."""

    def __init__(self, df: DataFrame):
        self.names = {name: f"input {i}" for i, name in enumerate(df.columns)}
        self.df = df.toDF(*self.names.values())

    def __getitem__(self, name: str):
        return F.col(f"`{self.names[name]}`")

    def restore(self, df: DataFrame, *new: str) -> DataFrame:
        """The input's columns under their names, then the ``new`` ones, which replace any of the same name."""
        taken = {name.lower() for name in new}
        kept = [self[name].alias(name) for name in self.names if name.lower() not in taken]
        return df.select(*kept, *new)
