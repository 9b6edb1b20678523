"""Account jobs: display masks, sign-up validation, phone regions and the region tree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.session import ensure_checkpoint_dir
from kinora.sources.tables import read_table

CJK = "\u4e00-\u9fa5"
# Sign-up patterns (Unicode digit classes, as the original validators use).
NAME_PATTERN = rf"(?U)^[{CJK}a-zA-Z][{CJK}a-zA-Z0-9_]*$"
PHONE_PATTERN = r"(?U)^1(3\d|5[0-35-9]|8[025-9]|47)\d{8}$"
MAIL_PATTERN = r"(?U)^[A-Za-z\d]+([-_.][A-Za-z\d]+)*@([A-Za-z\d]+[-.])+[A-Za-z\d]{2,4}$"
GENDER_PATTERN = r"^[0-2]$"
CJK_LIST_PATTERN = rf"^([{CJK}]*,)*[{CJK}]*$"


MASKED_EMAILS_SQL = """
SELECT user_id, substr(mail, 1, 3) || '***' || substr(mail, CAST(floor(length(mail) / 2) AS INTEGER) + 1) AS masked
FROM accounts
"""
REGION_PATHS_SQL = """
WITH RECURSIVE walk(code, depth, path, top_code) AS (
  SELECT code, 1, name, code FROM districts WHERE parent IS NULL
  UNION ALL
  SELECT d.code, w.depth + 1, w.path || '-' || d.name, w.top_code FROM districts d JOIN walk w ON d.parent = w.code
)
SELECT d.code, CAST(w.depth AS INTEGER) AS depth, w.path, w.top_code FROM districts d LEFT JOIN walk w USING (code)
"""
REGION_CHILDREN_SQL = "SELECT parent AS parent_code, code, name FROM districts WHERE parent IS NOT NULL"


def masked_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 3 characters of the mail, '***', then its second half (a display mask)."""
    mail = F.col("mail")
    half = F.floor(F.length(mail) / 2)
    return read_table(spark, data_dir, "accounts").select(
        "user_id", F.concat(F.substring(mail, 1, 3), F.lit("***"), F.substring(mail, (half + 1).cast("int"),
                                                                          F.length(mail))).alias("masked"))


def _required(c: str, pattern: str) -> F.Column:
    return ~F.coalesce(F.col(c).rlike(pattern), F.lit(False))


def _optional(c: F.Column, test: F.Column) -> F.Column:
    return ~(c.isNull() | (c.cast("string") == "") | F.coalesce(test, F.lit(False)))


def profile_violations(accounts: DataFrame) -> DataFrame:
    """Per account, the ascending list of failed sign-up rules (empty when valid)."""
    def dup(key: F.Column, name: str, where: F.Column | None = None) -> DataFrame:
        src = accounts if where is None else accounts.where(where)
        return src.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias(name))

    lname, lphone, lmail = F.lower("user_name"), F.lower("phone"), F.lower("mail")
    a = (accounts.withColumn("_ln", lname).withColumn("_lp", lphone).withColumn("_lm", lmail)
         .join(dup(lname, "_n_name").withColumnRenamed("_k", "_ln"), "_ln", "left")
         .join(dup(lphone, "_n_phone", F.coalesce(F.col("phone"), F.lit("")) != "").withColumnRenamed("_k", "_lp"),
               "_lp", "left")
         .join(dup(lmail, "_n_mail", F.col("user_status") == 1).withColumnRenamed("_k", "_lm"), "_lm", "left"))
    self_active = F.when(F.col("user_status") == 1, 1).otherwise(0)
    rules = [
        ("name", _required("user_name", NAME_PATTERN)),
        ("phone", _required("phone", PHONE_PATTERN)),
        ("mail", _required("mail", MAIL_PATTERN)),
        ("gender", _optional(F.col("gender"), F.col("gender").rlike(GENDER_PATTERN))),
        ("age", _optional(F.col("age"), F.col("age").between(0, 999))),
        ("province", _optional(F.col("province"), F.col("province").rlike(NAME_PATTERN))),
        ("city", _optional(F.col("city"), F.col("city").rlike(NAME_PATTERN))),
        ("district", _optional(F.col("district"), F.col("district").rlike(NAME_PATTERN))),
        ("prefers", _optional(F.col("prefers"), F.col("prefers").rlike(CJK_LIST_PATTERN))),
        ("hobbies", _optional(F.col("hobbies"), F.col("hobbies").rlike(CJK_LIST_PATTERN))),
        ("dup_name", F.coalesce(F.col("_n_name"), F.lit(0)) > 1),
        ("dup_phone", (F.coalesce(F.col("phone"), F.lit("")) != "") & (F.coalesce(F.col("_n_phone"), F.lit(0)) > 1)),
        ("dup_mail", (F.coalesce(F.col("_n_mail"), F.lit(0)) - self_active) >= 1),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return a.select("user_id", F.array_sort(failed).alias("violations"))


def profile_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account with the list of sign-up rules it violates."""
    return profile_violations(read_table(spark, data_dir, "accounts"))


def quarantine_invalid(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write accounts with at least one violation to the quarantine table."""
    v = profile_validation(spark, data_dir).where(F.size("violations") > 0)
    read_table(spark, data_dir, "accounts").join(v, "user_id").write.mode("overwrite").parquet(out_dir)


def phone_prefix_directory(accounts: DataFrame, digits: int = 7) -> DataFrame:
    """Prefix -> (province, city) learned from accounts with valid phones and stated places.

    The most common stated place per prefix wins (ties by name). A supplied
    carrier directory can replace this table in :func:`map_phone_regions`.
    """
    ok = accounts.where(F.col("phone").rlike(PHONE_PATTERN) & (F.trim("province") != "") & (F.trim("city") != ""))
    counts = ok.groupBy(F.substring("phone", 1, digits).alias("prefix"), F.trim("province").alias("province"),
                        F.trim("city").alias("city")).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("prefix").agg(F.max(F.struct("_n", F.col("province"), F.col("city"))).alias("_b"))
    return best.select("prefix", F.col("_b.province").alias("province"), F.col("_b.city").alias("city"))


def map_phone_regions(accounts: DataFrame, directory: DataFrame, digits: int = 7) -> DataFrame:
    a = accounts.select("user_id", "phone", F.when(F.col("phone").rlike(PHONE_PATTERN),
                                                   F.substring("phone", 1, digits)).alias("prefix"))
    return a.join(directory, "prefix", "left").select(
        "user_id", "phone", "prefix", "province", "city",
        F.when(F.col("province").isNotNull(), F.concat_ws("-", "province", "city")).alias("region"))


def phone_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's phone prefix mapped to a province and city."""
    accounts = read_table(spark, data_dir, "accounts")
    return map_phone_regions(accounts, phone_prefix_directory(accounts))


def region_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct children of every region."""
    return read_table(spark, data_dir, "districts").where(F.col("parent").isNotNull()).select(
        F.col("parent").alias("parent_code"), "code", "name")


def region_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full top-down path of every region, one join round for each level that the tree has.

    Rows not reached from a top-level region (missing parent or a loop) get
    nulls. Each round's frontier is checkpointed to keep lineage short.
    """
    ensure_checkpoint_dir(spark)
    d = read_table(spark, data_dir, "districts").select("code", "parent", "name")
    frontier = d.where(F.col("parent").isNull()).select(
        "code", F.lit(1).alias("depth"), F.col("name").alias("path"), F.col("code").alias("top_code"))
    levels = [frontier]
    while True:
        nxt = d.join(frontier.select(F.col("code").alias("parent"), F.col("depth").alias("_d"),
                                     F.col("path").alias("_p"), "top_code"), "parent").select(
            "code", (F.col("_d") + 1).alias("depth"), F.concat_ws("-", "_p", "name").alias("path"), "top_code")
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    resolved = reduce(lambda x, y: x.unionByName(y), levels)
    return d.select("code").join(resolved, "code", "left").select(
        "code", F.col("depth").cast("int").alias("depth"), "path", "top_code")
