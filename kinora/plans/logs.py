"""Log ingestion: access-log lines and CSV behaviour logs into typed rows partitioned by day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.sources.files import write_day_partitioned
from kinora.sources.tables import read_table

# Level word, 'yyyy-MM-dd HH:mm:ss,SSS' time, module and function, then the tab-separated request fields.
LINE_PATTERN = r"^(\w+) (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) (\S+) (\S+) (.*)$"
REQUEST_FIELDS = 7
EXCLUDED_PREFIX = "/static/"
EXCLUDED_PATHS = ("/favicon.ico",)


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed request rows; tracebacks, empty and malformed lines, static files and form bodies are dropped."""
    head = F.regexp_extract("line", LINE_PATTERN, 0) != ""
    rest = F.regexp_extract("line", LINE_PATTERN, 5)
    parsed = lines.dropDuplicates(["log_file", "line_no"]).where(head).select(
        "log_file", "line_no",
        F.regexp_extract("line", LINE_PATTERN, 1).alias("level"),
        F.try_to_timestamp(F.regexp_extract("line", LINE_PATTERN, 2), F.lit("yyyy-MM-dd HH:mm:ss,SSS"))
        .cast("timestamp_ntz").alias("ts"),
        F.split(rest, "\t", -1).alias("_f"),
    ).where((F.size("_f") == REQUEST_FIELDS) & F.col("ts").isNotNull())
    f = F.col("_f")
    cookie = f[0]
    out = parsed.select(
        "log_file", "line_no", F.to_date("ts").alias("day"), "ts", "level",
        F.when((cookie != "None") & (cookie != ""), cookie).alias("cookie"),
        f[1].alias("method"), f[2].alias("path"), f[3].alias("query"),
        f[5].try_cast("int").alias("status"), f[6].alias("reason"),
    )
    return out.where(~F.col("path").startswith(EXCLUDED_PREFIX) & ~F.col("path").isin(*EXCLUDED_PATHS))


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request rows of the site access logs."""
    return parse_access_log(read_table(spark, data_dir, "log_lines"))


def write_access_log(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the rows partitioned by day; a rerun replaces only the days it holds."""
    write_day_partitioned(access_log_ingest(spark, data_dir), out_dir)


BEHAVIOR_SCHEMA = ("seq long, user_id long, item_id long, cate_id long, brand_id long, shop_id long, btag string, "
                   "ts long")
#: First and last second of the years 1 to 9999, which dates can express.
DATE_SECONDS = (-62_135_596_800, 253_402_300_799)


def read_behavior_csv(spark: SparkSession, path: str) -> DataFrame:
    """The behaviour log from CSV files with a header line; ``unreadable`` holds records that do not fit the types.

    An empty field is null and a quoted empty one an empty text. Quotes inside a field are doubled.
    """
    return spark.read.schema(f"{BEHAVIOR_SCHEMA}, unreadable string").csv(
        path, header=True, multiLine=True, quote='"', escape='"', lineSep="\n", columnNameOfCorruptRecord="unreadable",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        # The reader takes texts equal to its null mark for null, so the mark is one that no text has.
        nullValue=uuid.uuid4().hex, emptyValue="")


def ingest_behavior_csv(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write the CSV log by day, each ``seq`` once, and return the written table.

    ``out_dir`` gets a ``log``, in which a rerun replaces the days that it holds, and a ``quarantine``.
    """
    records = read_behavior_csv(spark, path)
    records.where("unreadable is not null").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    day = F.when(F.col("ts").between(*DATE_SECONDS),
                 F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / 86400).cast("int")))
    rows = records.where("unreadable is null").drop("unreadable").dropDuplicates(["seq"]).withColumn("day", day)
    write_day_partitioned(rows, f"{out_dir}/log")
    return spark.read.schema(f"{BEHAVIOR_SCHEMA}, day date").parquet(f"{out_dir}/log")
