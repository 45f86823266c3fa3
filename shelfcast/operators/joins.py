"""Join helpers for large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from shelfcast.settings import MAX_BROADCAST_BYTES
from shelfcast.sources.scratch import materialize


def join_context(sales: DataFrame, context: DataFrame, how: str = "inner") -> DataFrame:
    """Join sales one-to-one with their context on `sale_id`.

    Both tables compress to a byte or two per row, so file size estimates could lead Spark to broadcast
    many millions of rows. The hint forces a sort-merge join instead.
    """
    return sales.join(context.hint("merge"), "sale_id", how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table with at most one row per key, using null-safe equality.

    Adaptive query execution won't split a skewed partition if the join shares its shuffle with an adjacent operator.
    A null-safe join shares no shuffle with regular joins, windows or aggregates, so skew handling still applies.
    """
    key_aliases = {
        name: f"_lookup_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its measured size is within `MAX_BROADCAST_BYTES`.

    Measuring the size before the join is planned avoids shuffling the large side. Above the threshold,
    the join shuffles as usual.
    """
    observation = Observation()
    row_bytes = octet_length(to_json(struct(*lookup.columns)))
    materialized = materialize(
        lookup.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    is_small = (observation.get.get("bytes") or 0) <= MAX_BROADCAST_BYTES.of(
        lookup.sparkSession
    )
    return broadcast(materialized) if is_small else materialized
