"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["point_lines", "feeds", "start_centres", "text_lines", "documents", "snapshot_log",
          "embeddings", "events", "benchmark"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def same_rows(spark_df, data_dir: str, sql: str):
    want, cols = duck_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in want), key=repr)
    return a, b
