"""The corpus pipeline: documents in, token ids out.

Each stage reads what the stage before it kept. ``run`` writes every stage to the session's shared
checkpoint folder, so a lost executor or a restart costs one stage at most."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import byte_bpe, decontamination, language_id, pii_spans, prefix_join
from tessera.llm.holdout import is_held_out
from tessera.session import checkpoint_dir
from tessera.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in a language; texts without a letter, empty and null ones go."""
    model = language_id.fit_languages(docs.where(~is_held_out("doc_id")))
    return language_id.keep_identified(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of copies and near copies."""
    return prefix_join.keep_first(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return pii_spans.redact(docs, pii_spans.fit_spans(docs))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of every document."""
    return byte_bpe.encode_texts(docs, byte_bpe.default_ranks())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark leaks", without_benchmarks),
    ("personal data", without_personal_data),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``; the token ids of what is kept."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{i}")
        docs = spark.read.parquet(path)
    return docs
