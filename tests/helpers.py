import math

import duckdb


def duck(sql: str, data_dir: str, tables: list[str]):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(rows, digits: int = 6):
    out = []
    for r in rows:
        vals = []
        for v in (r if isinstance(r, tuple) else tuple(r)):
            if isinstance(v, list):
                v = tuple(v)
            if isinstance(v, float):
                v = None if math.isnan(v) else round(v, digits)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
