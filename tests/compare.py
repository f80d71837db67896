"""Row-set comparison of a Spark result with a DuckDB result."""

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("games", "players", "pgn_records", "opening_catalog")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)) and type(v).__name__ in ("Decimal",):
        return round(float(v), 6)
    return v


def normalize(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str):
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    g, e = normalize(got), normalize(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
