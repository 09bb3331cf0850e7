"""Shared fixtures: a local Spark session and the stored test tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row, SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("checkpoints"))
    session = (
        SparkSession.builder.master("local[4]")
        .appName("quire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", ckpt)
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under `base` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')"
            )
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        if v.ndim == 0:
            return _norm_value(v.item())
        return str([_norm_value(x) for x in v])
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        # DuckDB hands maps over as {"key": [...], "value": [...]}.
        if set(v) == {"key", "value"} and not isinstance(v["key"], str) and v["key"] is not None:
            v = dict(zip(list(v["key"]), list(v["value"])))
        return str(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str([_norm_value(x) for x in v])
    return v


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    """Rows as comparable text, sorted; doubles rounded to six places."""
    out = df.astype(object).map(_norm_value).astype(str)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, b = normalize(actual), normalize(expected[list(actual.columns)])
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    diff = a.merge(b, how="outer", indicator=True)
    bad = diff[diff["_merge"] != "both"]
    assert bad.empty, bad.head(10).to_string()
