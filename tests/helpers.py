"""Comparison helpers: rows of a Spark result against rows of a DuckDB statement."""

import datetime as dt
import decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v))
    if isinstance(v, float):
        return ("f", repr(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return normalized(df.collect())


def duck_rows(con, sql):
    return normalized(con.execute(sql).fetchall())


def duck_columns(con, sql):
    return [d[0] for d in con.execute(sql).description]


def assert_same(df, con, sql):
    assert df.columns == duck_columns(con, sql)
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(f"{len(got)} rows, {len(want)} expected; missing {missing} extra {extra}")
