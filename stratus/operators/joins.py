"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_keys_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping the left side's key columns.

    Locations are coordinate texts and a missing coordinate is a location of
    its own, so joins on them must not drop NULL keys.  Spark plans ``<=>``
    keys as ordinary hash or sort-merge join keys.
    """
    renamed = right.select(
        *[right[k].alias(f"_key_{k}") for k in keys], *[right[c] for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"_key_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_key_{k}" for k in keys])
