"""Topic segments read as streams: restarts, growing segments, long messages and missing segments."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kinora.sources.topics import publish, read_topic
from kinora.streaming import jobs
from kinora.streaming.sinks import run_until_caught_up


def _take(spark, topic, work, task_bytes=64):
    """Reads what is new in the topic; returns all that was ever read from it."""
    run_until_caught_up(read_topic(spark, topic, task_bytes).writeStream.format("parquet").option(
        "path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").collect()


def test_restart_within_a_growing_segment(spark, tmp_path):
    topic, work = tmp_path / "topic", tmp_path / "work"
    (topic / "0").mkdir(parents=True)
    segment = topic / "0" / f"{0:020d}.jsonl"
    # Made-up messages: short, empty, longer than a task's range, and one that is only half written.
    first = ["a", "", "é" * 500, "b" * 63, "c" * 64, "repeated", "repeated"]
    segment.write_text("\n".join(first) + "\nhalf a mess", encoding="utf-8")
    assert sorted(r.value for r in _take(spark, str(topic), work)) == sorted(first)
    with segment.open("a", encoding="utf-8") as file:
        file.write("age\nd\n")
    (topic / "0" / f"{segment.stat().st_size:020d}.jsonl").write_text("next segment\n")
    (topic / "1").mkdir()
    (topic / "1" / f"{0:020d}.jsonl").write_text("next partition\n")
    want = [*first, "half a message", "d", "next segment", "next partition"]
    rows = _take(spark, str(topic), work)
    assert sorted(r.value for r in rows) == sorted(want)
    assert [r.value for r in sorted(rows, key=lambda r: (r.partition, r.position))] == want
    assert len(_take(spark, str(topic), work)) == len(want)


def test_published_messages_are_appended(spark, tmp_path):
    topic, work = str(tmp_path / "topic"), tmp_path / "work"
    numbers = spark.range(1000).select(F.col("id").cast("string").alias("value"))
    publish(numbers, topic, 3)
    assert len(_take(spark, topic, work, 500)) == 1000
    publish(numbers.limit(10), topic, 5)
    publish(numbers.limit(0), topic, 5)
    rows = _take(spark, topic, work, 500)
    assert sorted(int(r.value) for r in rows) == sorted([*range(1000), *range(10)])
    assert len({(r.partition, r.position) for r in rows}) == 1010
    with pytest.raises(Exception, match="line break"):
        publish(spark.createDataFrame([("two\nlines",)], "value string"), topic)
    assert len(_take(spark, topic, work, 500)) == 1010


def test_missing_segment_fails_the_stream(spark, tmp_path):
    topic, work = tmp_path / "topic", tmp_path / "work"
    (topic / "0").mkdir(parents=True)
    (topic / "0" / f"{0:020d}.jsonl").write_text("a\n")
    _take(spark, str(topic), work)
    # The segment with positions 2 to 9 never arrived.
    (topic / "0" / f"{10:020d}.jsonl").write_text("b\n")
    with pytest.raises(StreamingQueryException, match="no segment with position 2"):
        _take(spark, str(topic), work)


def test_site_events_from_a_topic_survive_restarts(spark, tmp_path):
    topic, out, checkpoint = (str(tmp_path / name) for name in ("topic", "out", "checkpoint"))

    def message(event_id):
        return (json.dumps({"event_id": event_id, "ts": "2024-01-01T00:00:00", "action": "browse", "title": "x\ny"}),)

    for ids in (range(50), range(40, 90)):
        publish(spark.createDataFrame([*map(message, ids), ("not json",)], "value string"), topic, 2)
        jobs.start_site_ingest(read_topic(spark, topic), out, checkpoint)
    log = jobs.site_event_log(spark, out).collect()
    assert sorted(r.event_id for r in log) == list(range(90))
    assert {r.title for r in log} == {"x\ny"}
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
