import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from clickpulse.session import build_session

TABLES = ("page_clicks", "click_lines", "word_lines", "shop_orders", "app_payments",
          "provider_payments", "user_actions", "action_rules")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="clickpulse-tests-")
    s = build_session("clickpulse-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="clickpulse-run-")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    """Comparable form: UTC-naive microsecond timestamps, dates as timestamps, lists as
    tuples, numbers as floats, rows sorted."""
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: type(v).__name__ == "date").any():
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, Decimal) and v.as_tuple().exponent < 0).any():
            df[c] = s.astype("float64")
        elif s.dtype == object:
            df[c] = s.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
        elif str(s.dtype) in ("Int64", "int64", "int32", "Int32", "int16", "int8", "float64", "bool"):
            df[c] = s.astype("float64")
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame):
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    pd.testing.assert_frame_equal(normalize(actual), normalize(expected), check_dtype=False)
