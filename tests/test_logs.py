import re

from kinora.plans import logs


def _python_parse(line):
    m = re.match(r"^(\w+) (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) (\S+) (\S+) (.*)$", line or "")
    if not m:
        return None
    f = m.group(5).split("\t")
    if len(f) != 7 or f[2].startswith("/static/") or f[2] == "/favicon.ico":
        return None
    cookie = None if f[0] in ("None", "") else f[0]
    return (m.group(1), cookie, f[1], f[2], f[3], int(f[5]), f[6])


def test_access_log_matches_python_parse(spark, data_root):
    for sub in ("sf0.01", "odd"):
        d = f"{data_root}/{sub}"
        lines = {(r.log_file, r.line_no): r.line for r in spark.read.parquet(f"{d}/log_lines.parquet").collect()}
        exp = {k: v for k, v in ((k, _python_parse(l)) for k, l in lines.items()) if v is not None}
        got = {(r.log_file, r.line_no): (r.level, r.cookie, r.method, r.path, r.query, r.status, r.reason)
               for r in logs.access_log_ingest(spark, d).collect()}
        assert got == exp
        assert "body" not in logs.access_log_ingest(spark, d).columns


def test_rerun_replaces_only_its_days(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    out = str(tmp_path / "log")
    logs.write_access_log(spark, sf001, out)
    first = spark.read.parquet(out).count()
    day = spark.read.parquet(out).select(F.min("day")).first()[0]
    one_day = logs.access_log_ingest(spark, sf001).where(F.col("day") == day)
    from kinora.sources.files import write_day_partitioned

    write_day_partitioned(one_day, out)
    assert spark.read.parquet(out).count() == first
