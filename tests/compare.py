"""Frame comparison used by the tests: same rows as multisets, doubles within tolerance."""

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if math.isnan(float(v)) else float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v.replace(tzinfo=None)
    return v


def _sort_key(row):
    def one(x):
        if x is None:
            return (1, "", 0)
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (0, "num", round(float(x), 6))
        return (0, type(x).__name__, x)
    return tuple(one(x) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_sort_key)
    for ra, re_ in zip(a, e):
        for col, x, y in zip(actual.columns, ra, re_):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool) \
                    and (isinstance(x, float) or isinstance(y, float)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (col, ra, re_)
            else:
                assert x == y, (col, ra, re_)


def spark_to_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([list(r) for r in rows], columns=df.columns, dtype=object)
