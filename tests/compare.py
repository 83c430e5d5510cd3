"""Order-insensitive comparison of Spark and DuckDB results."""

import datetime as dt
import math

import duckdb
import pandas as pd

TASK_TABLES = ("project_tasks", "phase_tasks", "contract_tasks")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TASK_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    return v


def rows(pdf: pd.DataFrame) -> list:
    return sorted((tuple(norm(x) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same(spark_df, duck_pdf: pd.DataFrame):
    a = spark_df.toPandas()
    assert list(a.columns) == list(duck_pdf.columns)
    ra, rb = rows(a), rows(duck_pdf)
    if ra != rb:
        sa, sb = set(ra), set(rb)
        raise AssertionError(
            f"{len(ra)} vs {len(rb)} rows; only Spark: {list(sa - sb)[:3]}; only SQL: {list(sb - sa)[:3]}"
        )
