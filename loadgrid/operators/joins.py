"""Many-to-one joins of task rows to what they link to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(facts: DataFrame, dims: DataFrame, fact_key: str, dim_key: str, how: str = "inner") -> DataFrame:
    """Join ``facts`` to ``dims`` (unique on ``dim_key``) on ``fact_key = dim_key``.

    ``how`` is 'inner' or 'left'. The result has the facts' columns followed by the
    dimension's columns except ``dim_key``; both sides may come from one DataFrame.

    One key may own a third of the facts. The join is left to Spark at every size:
    both sides are shuffled by nothing but the key, so that adaptive execution can
    split a hot key's partition over several tasks, or broadcast a dimension that
    turned out small (see ``build_session``).
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    others = [c for c in dims.columns if c != dim_key]
    renamed = dims.select(F.col(dim_key).alias("_dk"), *[F.col(c).alias(f"_d_{c}") for c in others])
    joined = facts.join(renamed, F.col(fact_key) == F.col("_dk"), how)
    return joined.select(*facts.columns, *[F.col(f"_d_{c}").alias(c) for c in others])
