"""Joining the fact to a dimension on its id.

Dimensions are inner-joined, so a fact row with a NULL or unknown id drops out
and a repeated dimension row repeats the fact row. The join carries no hint:
Spark broadcasts the dimension only when its estimated size (planning time) or
its measured shuffle output (adaptive execution, at run time) is below the
broadcast threshold, and otherwise runs a sort-merge join whose skewed fact
partitions (one seller may hold a large share of all lines) adaptive execution
splits. Sellers, products and customers all grow with the orders, so none of
them is forced into a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_dimension(fact: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``fact`` inner-joined to the ``columns`` of ``dim`` on ``key``."""
    return fact.join(dim.select(key, *columns), key, "inner")


def totals_through_dimension(fact: DataFrame, dim: DataFrame, key: str, group: str, **totals: Column) -> DataFrame:
    """``totals`` (counts and sums) of the fact per ``group``, a column of the dimension that ``key`` leads to.

    The fact is totalled per ``key`` before the join, so a single row per seller or
    product moves, however many orders it has. The rows are those of
    :func:`with_dimension`: NULL and unknown ids drop out, and a repeated dimension
    row counts its orders again.
    """
    per_key = fact.groupBy(key).agg(*[total.alias(name) for name, total in totals.items()])
    joined = with_dimension(per_key, dim, key, [group])
    # Sums keep the type of a first sum, so that later divisions keep their digits.
    return joined.groupBy(group).agg(*[F.sum(name).cast(per_key.schema[name].dataType).alias(name) for name in totals])
