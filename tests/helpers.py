import datetime
import decimal
import math

import duckdb


def normalize(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def sort_key(row):
    return tuple((x is None, type(x).__name__ if x is not None else "", x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=sort_key)


def duck(sql, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["ad_train", "ad_test", "taxi_train", "taxi_test"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(normalize(v) for v in r) for r in cur.fetchall()), key=sort_key)
