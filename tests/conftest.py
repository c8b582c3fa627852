"""Shared fixtures: a local Spark session, the test tables, and a DuckDB
runner for the reference SQL statements."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from tessera.session import build_session, ensure_checkpoint_dir

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ("region nation customer supplier part orders lineitem events documents embeddings pages benchmark "
          "labels conversations districts price_pages schools places aid_messages shop_orders offer_responses "
          "course_lines courses employees roles chat_messages").split()


def sf_dir(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tessera-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="tessera-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def root_small() -> str:
    return sf_dir("sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-test-", dir="/tmp")


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    import numpy as _np
    if isinstance(v, _np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    import datetime as _dt
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df, digits: int = 6) -> list[tuple]:
    """Normalised, sorted rows of a Spark DataFrame or pandas frame."""
    if hasattr(df, "toPandas"):
        records = [tuple(r) for r in df.collect()]
    else:
        records = [tuple(r) for r in df.astype(object).where(df.notna(), None).itertuples(index=False)]
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: repr(r))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6):
    got = rows_of(spark_df, digits)
    want = rows_of(expected, digits)
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
