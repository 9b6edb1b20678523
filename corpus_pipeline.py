"""From raw documents to a token file for training, in five stages.

Each stage works on all that the one before it kept. Results pass from stage to stage as Parquet in
the shared work folder, so a lost executor costs the running stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinora.llm.decontamination import benchmark, drop_contaminated
from kinora.llm.labels import labels
from kinora.llm.mixing import mix_sources, repeat_documents
from kinora.llm.quality import drop_bad_documents
from kinora.llm.simhash import drop_near_duplicates
from kinora.llm.tables import documents, stored
from kinora.llm.token_file import token_file_summary


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_bad_documents(docs, labels(spark, data_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, benchmark(spark, data_dir))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for; an id may then repeat."""
    return repeat_documents(mix_sources(docs))


def write_token_file(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token file."""
    return token_file_summary(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_clean_of_benchmarks),
    ("mixing", mix),
    ("tokens", write_token_file),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
