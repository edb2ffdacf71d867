"""Helpers to compare Spark results with DuckDB reference SQL."""

import datetime as dt
import os

import duckdb
from pyspark.sql import Row

from loglens.reference_sql import reference_sql

TABLES = ["log_records", "log_messages", "app_events"]


def normalize(value):
    if isinstance(value, Row):
        return tuple((k, normalize(v)) for k, v in value.asDict().items())
    if isinstance(value, dict):
        return tuple((k, normalize(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def canonical(rows):
    return sorted((normalize(r) for r in rows), key=repr)


def duckdb_rows(tables_dir: str, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]
