"""Tests for model training: holdout accuracy, no look-ahead leakage, and lossless save/load round trips."""

import os
import socket
from dataclasses import replace
from statistics import mean

import numpy as np
import pytest
from pyspark.cloudpickle import dumps
from pyspark.sql.functions import col, lit, nullif, pmod, xxhash64

from shelfcast import settings
from shelfcast.models import training
from shelfcast.schemas import FEATURES
from tests.helpers import (
    index_by_key,
    make_daily_sales,
    run_duckdb_query,
    session_with_settings,
)


def join_with_baselines(predictions_df, sql: str, data_dir: str) -> list[dict]:
    """Join predictions to the results of `sql` on `sale_id`, asserting that keys and shared columns match."""
    actual = index_by_key(predictions_df, "sale_id")
    expected = index_by_key(run_duckdb_query(sql, data_dir), "sale_id")
    assert actual.keys() == expected.keys()
    assert all(
        row | expected[key] == expected[key] | row for key, row in actual.items()
    )
    return [row | expected[key] for key, row in actual.items()]


def mae(rows: list[dict], forecast_col: str) -> float:
    return mean(abs(row["target"] - row[forecast_col]) for row in rows)


def mape(rows: list[dict], forecast_col: str = "prediction") -> float | None:
    errors = [
        abs(1 - row[forecast_col] / row["target"]) for row in rows if row["target"]
    ]
    return mean(errors) if errors else None


def random_sample(n_rows: int, seed: int) -> tuple:
    rng = np.random.default_rng(seed)
    X = rng.integers(20, size=(n_rows, len(FEATURES))).astype(float)
    return (
        X,
        X[:, 0] * X[:, 1] + rng.normal(size=n_rows),
        rng.integers(2**64, size=n_rows, dtype=np.uint64),
    )


def make_training_examples(spark, rows_per_model: dict[str, int]):
    """Build rows per `model`, some with null prices, in a session that distributes training above 100 rows."""
    session = session_with_settings(spark, {settings.MAX_TASK_TRAINING_ROWS.key: 100})
    models = lit([key for key, n_rows in rows_per_model.items() for _ in range(n_rows)])
    columns = {
        name: pmod(xxhash64("id", lit(name)), 9) for name in (*FEATURES, "target")
    }
    columns |= {
        "price": nullif(columns["price"], lit(3)),
        "sale_id": col("id"),
        "model": models[col("id")],
    }
    return session.range(sum(rows_per_model.values())).withColumns(columns)


def test_worker_sockets_enable_tcp_nodelay_where_supported():
    with socket.socket() as sock:
        training._enable_tcp_nodelay()
        nodelay_enabled = sock.getsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY)
        assert nodelay_enabled == hasattr(socket, "TCP_QUICKACK") and os.get_blocking(
            sock.fileno()
        )
