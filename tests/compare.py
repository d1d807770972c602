"""Compare a Spark result with rows stated in DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ("chat_feed", "event_feed", "login_feed", "login_records", "events")


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def normal_rows(df: pd.DataFrame) -> list[tuple]:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str)
        else:
            out[c] = s.astype(object).where(s.notna(), None).map(_text)
    rows = [tuple(r) for r in out.itertuples(index=False)]
    return sorted(rows, key=_key)


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _key(row: tuple) -> tuple:
    return tuple(("", "") if v is None else ("v", v) for v in row)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    got = spark_rows(spark_df)
    want = duckdb_rows(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normal_rows(got), normal_rows(want)
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; only in result: {sorted(gs - ws, key=_key)[:5]}; "
            f"only expected: {sorted(ws - gs, key=_key)[:5]}"
        )
