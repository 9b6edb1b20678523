"""Streaming jobs. Each ``start_*`` function builds and starts a query against a
checkpoint folder; the ``*_final`` readers return the result the sink holds.
The registered queries run a job until it has caught up with the data
folder, in a fresh work folder, and return that result.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators import activity as A
from kinora.operators import behavior as B
from kinora.operators import tags as T
from kinora.operators import text as TX
from kinora.session import work_path
from kinora.sources.tables import read_table, stream_table
from kinora.streaming.sinks import batch_writer, read_last_batch, read_latest, run_until_caught_up

COUNT_SCHEMA = "user_id long, cate_id long, pv long, fav long, cart long, buy long"


def _fresh(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, "streams", name, fresh=True)
    return f"{base}/out", f"{base}/checkpoint"


# ------------------------------------------------------------ behaviour counts

def behavior_count_stream(events: DataFrame) -> DataFrame:
    """Running pv/fav/cart/buy counts per (user, category); copies of a ``seq`` count once."""
    clean = (events.withColumn("btag", F.lower(F.trim("btag")))
             .where(F.col("btag").isin(*B.ACTIONS) & F.col("ts").isNotNull()).dropDuplicates(["seq"]))
    return B.action_counts(clean, ["user_id", "cate_id"])


def start_behavior_counts(spark: SparkSession, data_dir: str, out: str, checkpoint: str, once: bool = True):
    counts = behavior_count_stream(stream_table(spark, data_dir, "shop_behavior"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(out, "json"))
              .option("checkpointLocation", checkpoint))
    if once:
        return run_until_caught_up(writer)
    return writer.start()


def behavior_counts_final(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["user_id", "cate_id"], COUNT_SCHEMA, "json")


def behavior_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (user, category) after streaming the whole behaviour log."""
    out, ck = _fresh(spark, "behavior_counts")
    start_behavior_counts(spark, data_dir, out, ck)
    return behavior_counts_final(spark, out)


# ------------------------------------------------------------ click windows

def click_window_stream(events: DataFrame, window: int = 300, slide: int = 60, late: str | None = None) -> DataFrame:
    """Recommended-browse counts per sliding window on event time.

    Late clicks count like any other. ``late`` bounds the state instead, at the price of dropping
    clicks that come later than that.
    """
    clicks = (events.where((F.lower(F.trim("action")) == "browse") & F.coalesce(F.col("from_rcmd"), F.lit(False)))
              .select("event_id", F.col("ts").cast("timestamp").alias("ets")))
    clicks = (clicks.withWatermark("ets", late) if late else clicks).dropDuplicates(["event_id", "ets"])
    return clicks.groupBy(F.window("ets", f"{window} seconds", f"{slide} seconds")).agg(
        F.count(F.lit(1)).alias("clicks")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "clicks")


def start_click_counts(spark, data_dir, out, checkpoint, once=True, late: str | None = None):
    counts = click_window_stream(stream_table(spark, data_dir, "site_events"), late=late)
    writer = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(out, "json"))
              .option("checkpointLocation", checkpoint))
    return run_until_caught_up(writer) if once else writer.start()


def click_counts_final(spark: SparkSession, out: str, window: int = 300, slide: int = 60) -> DataFrame:
    """Latest count per window on a time spine, empty windows as 0."""
    counts = read_latest(spark, out, ["window_start"], "window_start timestamp, window_end timestamp, clicks long",
                         "json")
    secs = counts.select(F.unix_seconds("window_start").alias("s"), "clicks")
    # Windows [s, s + window) covering the clicks: s from the first click's windows to the last click's.
    bounds = secs.agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.lit(slide))).alias("s"))
    return spine.join(secs, "s", "left").select(
        F.timestamp_seconds("s").cast("timestamp_ntz").alias("window_start"),
        F.timestamp_seconds(F.col("s") + window).cast("timestamp_ntz").alias("window_end"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"))


def recommended_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 300 s / 60 s counts of recommended browses, empty windows as zero."""
    out, ck = _fresh(spark, "click_counts")
    start_click_counts(spark, data_dir, out, ck)
    return click_counts_final(spark, out)


# ------------------------------------------------------------ shopper profile

COMPLETE_KEY = "\u0000complete"


def _unpivot_text(df: DataFrame, cols: list[str], with_complete: bool) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]
    if with_complete:
        complete = F.when(sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0)) == 0, "1").otherwise("0")
        pairs.append(F.struct(F.lit(COMPLETE_KEY).alias("column"), complete.alias("value")))
    return df.select(F.inline(F.array(*pairs)))


def start_shopper_profile(spark, data_dir, out, checkpoint, once=True):
    src = stream_table(spark, data_dir, "shoppers")
    counts = _unpivot_text(src, src.columns, True).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(out))
              .option("checkpointLocation", checkpoint))
    return run_until_caught_up(writer) if once else writer.start()


def shopper_profile_final(spark: SparkSession, out: str, key_col: str = "user_id") -> DataFrame:
    vc = read_latest(spark, out, ["column", "value"], "column string, value string, n long")
    cols = vc.where(F.col("column") != COMPLETE_KEY)
    complete = vc.where((F.col("column") == COMPLETE_KEY) & (F.col("value") == "1")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("complete"))
    summary = cols.groupBy("column").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"))
    from kinora.operators.common import attach_scalars

    summary = attach_scalars(summary, complete).select(
        "column", F.lit("summary").alias("kind"), F.lit(None).cast("string").alias("value"),
        F.col("rows").cast("bigint").alias("rows"), F.col("distinct").cast("bigint").alias("distinct"),
        F.col("nulls").cast("bigint").alias("nulls"), (100.0 * F.col("nulls") / F.col("rows")).alias("null_pct"),
        F.col("complete").cast("bigint").alias("complete"))
    values = cols.where(F.col("column") != key_col).select(
        "column", F.lit("value").alias("kind"), "value", F.col("n").alias("rows"),
        F.lit(None).cast("bigint").alias("distinct"), F.lit(None).cast("bigint").alias("nulls"),
        F.lit(None).cast("double").alias("null_pct"), F.lit(None).cast("bigint").alias("complete"))
    return summary.unionByName(values)


def shopper_stream_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, distinct and null counts per shopper column plus class frequencies, from a stream."""
    out, ck = _fresh(spark, "shopper_profile")
    start_shopper_profile(spark, data_dir, out, ck)
    return shopper_profile_final(spark, out)


# ------------------------------------------------------------ approximate cardinalities

def start_cardinality_sketch(spark, data_dir, out, checkpoint, once=True, log_buckets: int = 14):
    src = stream_table(spark, data_dir, "shop_behavior")
    est = _unpivot_text(src, src.columns, False).groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        # Small counts are exact: a sketch lists its values until it fills.
        F.hll_sketch_estimate(F.hll_sketch_agg("value", log_buckets)).alias("approx_distinct"))
    writer = (est.writeStream.outputMode("complete").foreachBatch(batch_writer(out))
              .option("checkpointLocation", checkpoint))
    return run_until_caught_up(writer) if once else writer.start()


def approx_stream_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per behaviour-log column, from a stream."""
    out, ck = _fresh(spark, "cardinalities")
    start_cardinality_sketch(spark, data_dir, out, ck)
    return read_last_batch(spark, out, "column string, rows long, approx_distinct long")


# ------------------------------------------------------------ shopper imputation

IMPUTE_FEATURES = ["cms_segid", "cms_group_id", "final_gender_code", "age_level", "shopping_level", "occupation"]


def fit_pvalue_model(snapshot: DataFrame, trees: int = 5, seed: int = 42):
    """Random forest over the known ``pvalue_level`` rows of a snapshot."""
    known = snapshot.where(F.col("pvalue_level").isNotNull()).withColumn("label", F.col("pvalue_level").cast("double"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=IMPUTE_FEATURES, outputCol="features", handleInvalid="keep"),
                            RandomForestClassifier(numTrees=trees, seed=seed, labelCol="label")])
    return pipe.fit(known)


def impute_pvalue(model, shoppers: DataFrame) -> DataFrame:
    scored = model.transform(shoppers)
    return scored.select(
        "user_id", F.coalesce(F.col("pvalue_level"), F.col("prediction").cast("int")).alias("pvalue_level"),
        F.col("pvalue_level").isNull().alias("imputed"), "new_user_class_level")


def start_shopper_features(spark, data_dir, out, checkpoint, once=True):
    model = fit_pvalue_model(read_table(spark, data_dir, "shoppers"))
    filled = impute_pvalue(model, stream_table(spark, data_dir, "shoppers"))
    writer = (filled.writeStream.format("csv").option("header", "true").option("path", out)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return run_until_caught_up(writer) if once else writer.start()


def shopper_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers with missing purchase-value levels filled by a classifier, from a stream."""
    out, ck = _fresh(spark, "shopper_features")
    start_shopper_features(spark, data_dir, out, ck)
    return spark.read.schema("user_id long, pvalue_level int, imputed boolean, new_user_class_level int").option(
        "header", "true").csv(out)


# ------------------------------------------------------------ hot topics

FEED_SCHEMA = "msg_offset long, arrived timestamp_ntz, value string"
TOPIC_POST_SCHEMA = ("hour timestamp_ntz, post_id long, "
                     "latest struct<msg_offset: bigint, topic: string, heat: decimal(38,6)>, batch_id long")


def start_topic_heat(spark, data_dir, out, checkpoint, once=True):
    """Keep every batch's last record of each post and hour; batches are merged when topics are ranked."""
    sink = batch_writer(out)
    writer = (stream_table(spark, data_dir, "post_feed", schema=FEED_SCHEMA).writeStream
              .foreachBatch(lambda batch, batch_id: sink(TX.hourly_topic_posts(batch), batch_id))
              .option("checkpointLocation", checkpoint))
    return run_until_caught_up(writer) if once else writer.start()


def topic_heat_final(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    posts = spark.read.schema(TOPIC_POST_SCHEMA).parquet(out)
    return TX.rank_topics(posts.groupBy("hour", "post_id").agg(F.max("latest").alias("latest")), k)


def topic_heat_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hottest topics of every hour in the post stream."""
    out, ck = _fresh(spark, "topic_heat")
    start_topic_heat(spark, data_dir, out, ck)
    return topic_heat_final(spark, out)


# ------------------------------------------------------------ site events from a topic

EVENT_SCHEMA = (
    "event_id long, ts string, user_id long, cookie_uuid string, action string, movie_id long, from_rcmd boolean, "
    "rating int, comment_id long, title string, content string, emotion int, search_type string, search_key string, "
    "user_agent string, user_ip string, profile struct<gender: string, age: int, province: string, city: string, "
    "district: string, prefers: string, hobbies: string>")


def parse_site_messages(messages: DataFrame) -> DataFrame:
    """``(value, event)`` for each JSON message; ``event`` is null without an id, a time or an action."""
    event = F.from_json("value", EVENT_SCHEMA)
    parsed = messages.select("value", event.alias("event")).withColumn(
        "event", F.col("event").withField("ts", F.col("event.ts").try_cast("timestamp_ntz")))
    whole = F.col("event.event_id").isNotNull() & F.col("event.ts").isNotNull() & F.col("event.action").isNotNull()
    return parsed.select("value", F.when(whole, F.col("event")).alias("event"))


def start_site_ingest(messages: DataFrame, out: str, checkpoint: str, once: bool = True):
    """Write a stream of JSON messages (``value``) to an event log by day; unreadable ones go to a quarantine."""

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_site_messages(batch)
        events = parsed.where("event is not null").select("event.*").dropDuplicates(["event_id"])
        events.withColumn("day", F.to_date("ts")).write.mode("overwrite").partitionBy("day").parquet(
            f"{out}/log/batch_id={batch_id}")
        parsed.where("event is null").select("value").write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return run_until_caught_up(writer) if once else writer.start()


def site_event_log(spark: SparkSession, out: str) -> DataFrame:
    """Each event of the log once, however often its message came."""
    schema = EVENT_SCHEMA.replace("ts string", "ts timestamp_ntz") + ", batch_id long, day date"
    return spark.read.schema(schema).parquet(f"{out}/log").dropDuplicates(["event_id"]).drop("batch_id", "day")


def ingest_site_topic(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """The event log after all ``messages`` have been read, in a fresh work folder."""
    out, ck = _fresh(spark, "site_topic")
    start_site_ingest(messages, out, ck)
    return site_event_log(spark, out)


# ------------------------------------------------------------ post alerts

ALERT_SCHEMA = "msg_offset long, post_id long, kind string, keyword string, heat double, sentiment int"


def write_topic(df: DataFrame, options: dict | None, fallback_path: str) -> None:
    """Publish ``(key, value)`` rows: to Kafka when broker options are given, else to a folder."""
    if options and "kafka.bootstrap.servers" in options:
        df.write.format("kafka").options(**options).save()
    else:
        df.select("key", F.col("value").cast("string").alias("value")).write.mode("overwrite").json(fallback_path)


def start_post_alerts(spark, data_dir, out, checkpoint, once=True, topic_options: dict | None = None):
    kw = TX.keywords(read_table(spark, data_dir, "alert_words")).cache()
    file_sink = batch_writer(f"{out}/alerts", "csv", header="true")

    def process(batch: DataFrame, batch_id: int) -> None:
        alerts = TX.post_alerts(batch, kw).cache()
        file_sink(alerts, batch_id)
        write_topic(TX.alert_topic_value(alerts), topic_options, f"{out}/topic/batch_id={batch_id}")
        alerts.unpersist()

    writer = (stream_table(spark, data_dir, "post_feed").writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return run_until_caught_up(writer) if once else writer.start()


def post_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword, hot-post and sentiment alerts emitted by the post stream."""
    out, ck = _fresh(spark, "post_alerts")
    start_post_alerts(spark, data_dir, out, ck)
    return spark.read.schema(ALERT_SCHEMA + ", batch_id long").option("header", "true").csv(f"{out}/alerts").drop(
        "batch_id")


# ------------------------------------------------------------ tag weights

TAG_STATE_SCHEMA = "user_id long, tag_type string, tag_name string, tag_weight long"


def start_tag_weights(spark, data_dir, out, checkpoint, once=True, buckets: int = 16):
    """Keep folded tag weights current from the activity stream.

    Each micro-batch appends its events to an event store, reports rows older
    than the user's latest stored event as late, and recomputes the fold for
    the users it touched from the start state and their full ordered history.
    The state table is partitioned by user bucket and only touched buckets are
    rewritten (dynamic partition overwrite), so a replayed batch is idempotent.
    """
    movies = read_table(spark, data_dir, "movies")
    tags = read_table(spark, data_dir, "interest_tags")
    store, state, late = f"{out}/events", f"{out}/state", f"{out}/late"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.cache()
        users = batch.where(F.col("user_id").isNotNull()).select("user_id").distinct()
        try:
            prior = spark.read.parquet(store).where(F.col("batch_id") < batch_id)
            latest = prior.groupBy("user_id").agg(F.max(F.struct("ts", "event_id")).alias("_m"))
            batch.join(latest, "user_id").where(F.struct("ts", "event_id") < F.col("_m")).drop("_m").write.mode(
                "overwrite").parquet(f"{late}/batch_id={batch_id}")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        batch.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        history = spark.read.parquet(store).where(F.col("batch_id") <= batch_id).drop("batch_id").join(
            users, "user_id", "left_semi")
        ev = A.clean_events(history)
        user_tags = tags.join(users, "user_id", "left_semi")
        ups = T.activity_updates(ev, movies).unionByName(T.profile_updates(ev, user_tags))
        folded = T.fold_weights(T.start_state(user_tags), ups)
        touched = users.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
        keep = _read_state(spark, state).join(touched.select("bucket").distinct(), "bucket", "left_semi").join(
            users, "user_id", "left_anti") if _exists(spark, state) else None
        new = folded.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
        rows = new if keep is None else new.unionByName(keep)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(state)
        batch.unpersist()

    writer = (stream_table(spark, data_dir, "site_events").writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return run_until_caught_up(writer) if once else writer.start()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_state(spark: SparkSession, path: str) -> DataFrame:
    """The current state, checkpointed because the same folder is rewritten in this batch."""
    return spark.read.schema(TAG_STATE_SCHEMA + ", bucket int").parquet(path).checkpoint(eager=True)


def tag_weights_final(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Stream state for users with events, start state for everyone else."""
    tags = read_table(spark, data_dir, "interest_tags")
    state = spark.read.schema(TAG_STATE_SCHEMA + ", bucket int").parquet(f"{out}/state").drop("bucket")
    untouched = T.start_state(tags).join(state.select("user_id").distinct(), "user_id", "left_anti").withColumnRenamed(
        "start", "tag_weight")
    return state.unionByName(untouched)


def tag_weight_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest-tag weights kept current from the site activity stream."""
    out, ck = _fresh(spark, "tag_weights")
    start_tag_weights(spark, data_dir, out, ck)
    return tag_weights_final(spark, data_dir, out)
