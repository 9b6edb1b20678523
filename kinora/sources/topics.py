"""Topics kept as segment files, published in batches and read as streams with offsets.

A topic is a folder with one subfolder per partition. Its messages are the lines of segment files, each named for
the position of its first byte in the partition: ``<topic>/3/00000000000000524288.jsonl``. A stream's offset is one
position for each partition, so it may stop and go on anywhere in a segment, also in one that still grows.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_FORMAT = "topic_segments"


def publish(messages: DataFrame, topic: str, partitions: int = 8) -> None:
    """Append the texts in ``value`` to a topic, as one new segment for each partition.

    A null becomes an empty message; a message with a line break fails the job before anything is published.
    A call that fails while its segments are moved in has published some of them, so a second try may repeat
    messages. One caller at a time may publish to a topic.
    """
    line = F.when(F.contains("value", F.lit("\n")), F.raise_error(F.lit("a message holds a line break"))).otherwise(
        F.coalesce("value", F.lit("")))
    staged = f"{topic}/_staged/{uuid.uuid4().hex}"
    messages.select(line.alias("value")).repartition(partitions).write.text(staged, lineSep="\n")
    files, folder = fs.FileSystem.from_uri(staged)
    target = folder.rsplit("/", 2)[0]
    for file in files.get_file_info(fs.FileSelector(folder)):
        if file.base_name.startswith("part-") and file.size:
            partition = f"{target}/{int(file.base_name.split('-')[1])}"
            files.create_dir(partition)
            end = max((int(s.base_name.split(".")[0]) + s.size for s in files.get_file_info(fs.FileSelector(partition))),
                      default=0)
            files.move(file.path, f"{partition}/{end:020d}.jsonl")


def read_topic(spark: SparkSession, topic: str, task_bytes: int = 16 << 20) -> DataFrame:
    """A stream of ``(partition, position, value)`` over all messages of a topic.

    A message counts once its line break is written. Tasks read up to ``task_bytes`` of a segment. The stream fails
    if a segment that it hasn't read yet is gone. The folder must be one that Arrow can open (local, HDFS, S3, GCS).
    """
    spark.dataSource.register(_segment_source())
    stream = spark.readStream.format(SEGMENT_FORMAT).option("path", topic).option("task_bytes", task_bytes).load()
    return stream.withColumn("value", F.col("value").cast("string"))


def _segment_source() -> type:
    """The data source class, made in a function so that Spark ships its code to executors without this package."""
    import io
    from dataclasses import dataclass

    import pyarrow as pa
    from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

    @dataclass
    class Lines(InputPartition):
        """The messages of a segment that start at bytes ``begin`` to ``end`` of its file."""

        partition: int
        first: int
        path: str
        begin: int
        end: int

    class SegmentReader(DataSourceStreamReader):
        def __init__(self, topic: str, task_bytes: int):
            self.topic, self.task_bytes = topic, task_bytes

        def segments(self) -> dict[str, list[tuple[int, int, str]]]:
            """First position, size and path of each segment, in order, by partition."""
            files, folder = fs.FileSystem.from_uri(self.topic)
            found: dict[str, list[tuple[int, int, str]]] = {}
            for partition in files.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
                if partition.base_name.isdigit():
                    found[partition.base_name] = sorted(
                        (int(s.base_name.split(".")[0]), s.size, s.path)
                        for s in files.get_file_info(fs.FileSelector(partition.path)) if s.base_name[:1].isdigit())
            return {partition: segments for partition, segments in found.items() if segments}

        def whole_lines(self, path: str, size: int) -> int:
            """Bytes of a file up to its last line break."""
            files, _ = fs.FileSystem.from_uri(self.topic)
            with files.open_input_file(path) as file:
                while size:
                    begin = max(0, size - 65536)
                    file.seek(begin)
                    at = file.read(size - begin).rfind(b"\n")
                    if at >= 0:
                        return begin + at + 1
                    size = begin
            return 0

        def initialOffset(self) -> dict:
            return {partition: segments[0][0] for partition, segments in self.segments().items()}

        def latestOffset(self) -> dict:
            last = {partition: segments[-1] for partition, segments in self.segments().items()}
            return {partition: first + self.whole_lines(path, size) for partition, (first, size, path) in last.items()}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            tasks = []
            found = self.segments()
            for partition, stop in end.items():
                segments = found.get(partition, [])
                # A partition that is new since the last batch starts with its first segment.
                at = start.get(partition, segments[0][0] if segments else stop)
                for first, size, path in segments:
                    upto = min(stop, first + size)
                    if first <= at < upto:
                        tasks += [Lines(int(partition), first, path, begin - first, min(begin + self.task_bytes, upto) - first)
                                  for begin in range(at, upto, self.task_bytes)]
                        at = upto
                if at < stop:
                    raise ValueError(f"partition {partition} of {self.topic} has no segment with position {at}")
            return tasks

        def read(self, task: Lines):
            files, _ = fs.FileSystem.from_uri(self.topic)
            with io.BufferedReader(files.open_input_file(task.path)) as file:
                at = task.begin
                if at:
                    # A message that began before this range belongs to the task before.
                    file.seek(at - 1)
                    at += len(file.readline()) - 1
                positions, values = [], []
                while at < task.end:
                    line = file.readline()
                    if not line.endswith(b"\n"):
                        raise ValueError(f"{task.path} got shorter")
                    positions.append(task.first + at)
                    values.append(line[:-1])
                    at += len(line)
            yield pa.RecordBatch.from_arrays(
                [pa.array([task.partition] * len(values), pa.int32()), pa.array(positions, pa.int64()),
                 pa.array(values, pa.binary())], ["partition", "position", "value"])

    class SegmentSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return SEGMENT_FORMAT

        def schema(self) -> str:
            return "partition int, position long, value binary"

        def streamReader(self, schema) -> DataSourceStreamReader:
            return SegmentReader(self.options["path"], int(self.options["task_bytes"]))

    return SegmentSource
