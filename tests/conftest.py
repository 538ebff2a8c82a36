"""Shared fixtures: one local session, the test-data folders and a DuckDB helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from collospark.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["ngram_lines", "bigram_counts", "stopword_lists", "volumes", "book_pages",
          "stage_runs", "stage_lines", "pair_judgments"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="collospark-test-checkpoints-")
    session = build_session("local[4]", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": checkpoints,
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    import datetime
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v if math.isinf(v) else round(v, 6)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(_norm(x))) for x in row)


def same_rows(got, expected, rel: float = 1e-9) -> bool:
    """Multiset equality of row tuples; doubles within a relative tolerance."""
    a, b = sorted(map(tuple, got), key=_key), sorted(map(tuple, expected), key=_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if math.isnan(u) or math.isnan(v):
                    if not (math.isnan(u) and math.isnan(v)):
                        return False
                elif math.isinf(u) or math.isinf(v):
                    if u != v:
                        return False
                elif abs(u - v) > rel * max(1.0, abs(u), abs(v)):
                    return False
            elif _norm(u) != _norm(v):
                return False
    return True
