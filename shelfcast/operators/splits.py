"""Train/test splits, cross-validation folds and stratified sampling of feature rows."""

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    least,
    lit,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from shelfcast.functions.dates import calendar_months_between, collect_date_literal
from shelfcast.functions.numeric import total
from shelfcast.operators.joins import broadcast_if_small, join_lookup
from shelfcast.sources.scratch import materialize

TRAIN_FRACTION = 0.8
N_FOLDS = 3


def is_train(
    rows: DataFrame, fraction: float = TRAIN_FRACTION, weight: str | None = None
) -> Column:
    """Return a predicate that is true through the first date on which the cumulative row share reaches `fraction`.

    The cutoff is computed eagerly from per-date counts, so no date is split between train and test.
    `weight` names an optional column holding the number of rows that each row represents.
    """
    row_count = F.sum(weight) if weight else F.count("*")
    daily_counts = dict(
        sorted(rows.groupBy(unix_date("sale_date")).agg(row_count).collect())
    )
    n_rows = sum(daily_counts.values())
    running_counts = zip(daily_counts, accumulate(daily_counts.values()))
    cutoff = next(
        (
            day
            for day, running_count in running_counts
            if running_count / n_rows >= fraction
        ),
        0,
    )
    return col("sale_date") <= date_from_unix_date(lit(cutoff))


class MonthlyFolds:
    """Walk-forward folds over the last calendar months of `rows`, numbered from 1."""

    def __init__(
        self, rows: DataFrame, n_folds: int = N_FOLDS, date_col: str = "sale_date"
    ):
        self._rows = rows
        self._n_folds = n_folds
        self._month = trunc(date_col, "month")
        self._own_fold = n_folds - calendar_months_between(
            col(date_col), collect_date_literal(rows, F.max(date_col))
        )

    def test_rows(self) -> DataFrame:
        """Return the rows in the test months, with `fold` and `test_month` added."""
        return self._rows.withColumns(
            {"fold": self._own_fold, "test_month": self._month}
        ).filter("fold >= 1")

    def train_rows(self) -> DataFrame:
        """Return each row once for every `fold` with a later test month."""
        folds = explode(lit(list(range(1, self._n_folds + 1))))
        return self._rows.withColumn("fold", folds).filter(col("fold") > self._own_fold)


def sample_per_key(
    rows: DataFrame, key: str, sample_size: int, seed: int, expected: DataFrame
) -> DataFrame:
    """Uniformly sample exactly `sample_size` rows per key, or all if there are fewer, and add the key's `n_rows`.

    The rows with the lowest hash of `sale_id` are selected. `expected` holds an estimate of each key's `n_rows`,
    so that one pass can count all rows while retaining only about twice `sample_size`. If too few are retained,
    the pass is retried with the actual counts. The estimate therefore affects the cost, but never the sample.
    """
    uniform_hash = xxhash64(lit(seed), "sale_id") / 2.0**64 + 0.5
    n_candidates = total(when(col("row").isNotNull(), col("count")))
    key_sizes = broadcast_if_small(expected)
    for oversampling_factor in count(2):
        is_candidate = uniform_hash * col("n_rows") <= oversampling_factor * sample_size
        joined = join_lookup(rows, key_sizes.select(key, "n_rows"), key, "left")
        candidates = materialize(
            joined.groupBy(
                key, when(is_candidate, struct(rows.columns)).alias("row")
            ).count()
        )
        counts = candidates.groupBy(key).agg(
            F.sum("count").alias("n_rows"), n_candidates.alias("n_drawn")
        )
        key_sizes = broadcast_if_small(counts)
        if key_sizes.filter(
            col("n_drawn") < least("n_rows", lit(sample_size))
        ).isEmpty():
            break
    return (
        join_lookup(
            candidates.filter(col("row").isNotNull()).select("row.*"), key_sizes, key
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(key).orderBy(uniform_hash, "sale_id")),
        )
        .filter(col("place") <= sample_size)
        .select(*rows.columns, "n_rows")
    )
