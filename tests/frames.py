"""Helpers to compare result frames regardless of row order."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def normalise(df: pd.DataFrame, digits: int = 9) -> list[tuple]:
    out = []
    for row in df.itertuples(index=False):
        cells = []
        for v in row:
            if isinstance(v, (list, np.ndarray)):
                cells.append(tuple(v))
            elif v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                cells.append(None)
            elif isinstance(v, pd.Timestamp):
                v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
                cells.append(v.isoformat())
            elif hasattr(v, "isoformat"):
                cells.append(pd.Timestamp(v).isoformat())
            elif isinstance(v, float):
                cells.append(round(v, digits))
            elif hasattr(v, "item"):
                cells.append(v.item())
            else:
                cells.append(v)
        out.append(tuple(cells))
    return sorted(out, key=repr)


def same_rows(spark_df, expected: pd.DataFrame, digits: int = 9) -> bool:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    return normalise(got, digits) == normalise(expected, digits)
