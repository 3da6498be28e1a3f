"""Small DataFrame helpers: null-safe key matching and one-row assembly."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition matching ``keys`` with null equal to null."""
    return reduce(lambda acc, k: acc & left[k].eqNullSafe(right[k]),
                  keys[1:], left[keys[0]].eqNullSafe(right[keys[0]]))


def semi_join_on(facts: DataFrame, chosen: DataFrame, keys: Sequence[str],
                 chosen_is_tiny: bool = False) -> DataFrame:
    """Keep the rows of ``facts`` whose ``keys`` equal a row of ``chosen`` (null-safe).

    Pass ``chosen_is_tiny=True`` only when ``chosen`` has a proven bound, such as
    a top-1 result; it is then broadcast. Otherwise Spark decides from sizes.
    """
    side = chosen.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    if chosen_is_tiny:
        side = F.broadcast(side)
    cond = reduce(lambda acc, k: acc & facts[k].eqNullSafe(side[f"_k_{k}"]),
                  keys[1:], facts[keys[0]].eqNullSafe(side[f"_k_{keys[0]}"]))
    return facts.join(side, cond, "left_semi")


def one_row(*frames: DataFrame) -> DataFrame:
    """Assemble single-row results that share no columns into one row.

    The rows are stacked and folded by one global aggregate, so no join is
    needed. Each column is non-null in at most one input, so ``max`` picks it.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    columns = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
