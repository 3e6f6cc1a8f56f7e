"""Compare a Spark result with reference rows as multisets, doubles rounded to 6 places."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal


def normalize(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dict):
        return tuple((k, normalize(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, normalize(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(normalize(x) for x in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, check_names: bool = True) -> None:
    names, expected = duck_rows(con, sql)
    if check_names:
        assert df.columns == names, (df.columns, names)
    got = spark_rows(df)
    cg, ce = Counter(got), Counter(expected)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, f"missing={missing}\nextra={extra}\n({len(got)} vs {len(expected)} rows)"
