"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to ``lookup_df`` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a
    shuffle and no later step relies on the join's partitioning. A table that was just aggregated by
    the join key, the usual case here, breaks the first condition, and grouping by the key afterwards
    breaks the second. Null-safe keys hash differently from plain ones, which satisfies both, so a hot key
    is spread over as many tasks as its size requires. Spark still broadcasts ``lookup_df`` instead
    whenever it finds it smaller than the broadcast threshold.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_their_{key}" for key in keys}
    condition = expr(
        " AND ".join(
            f"{left_key} <=> {right_key}" for left_key, right_key in key_aliases.items()
        )
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
