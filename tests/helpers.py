import datetime as dt
import math
from decimal import Decimal

import duckdb

from kursbook.sources.tables import SCHEMAS


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df):
    return sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=repr)


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return sorted((tuple(normalise(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
