"""Compare Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tradewind.schemas import SOURCE_TABLES


def duck_views(root: str, tables=SOURCE_TABLES) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each source table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _canon(v):
    if v is None:
        return ("0", "")
    if isinstance(v, bool):
        return ("b", str(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        if f == 0:
            f = 0.0
        return ("n", format(f, ".10g"))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def canonical_rows(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(_canon(r[c]) for c in columns) for r in rows]


def spark_rows(df) -> tuple[list[str], list[dict]]:
    table = df.toArrow()
    return table.column_names, table.to_pylist()


def duck_rows(con, sql: str) -> tuple[list[str], list[dict]]:
    table = con.sql(sql).to_arrow_table()
    return table.column_names, table.to_pylist()


def assert_matches_sql(df, con, sql: str, ordered: bool = False) -> None:
    """Assert the Spark frame equals the SQL result as a multiset (or a list)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a = canonical_rows(s_rows, s_cols)
    b = canonical_rows(d_rows, d_cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a, b = sorted(a), sorted(b)
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n spark {x}\n sql   {y}"
