"""From raw documents to token files, in five stages.

Every stage takes the documents that the one before it kept, as a Parquet table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.llm import decontamination, mixing, near_duplicates, quality, token_files
from portalpub.llm.joins import broadcast_if_small, without_ids
from portalpub.session import new_run_dir
from portalpub.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are more likely than not toxic or of low quality."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    judged = quality.score_documents(docs, model, host="source", path="lang").checkpoint()
    return without_ids(docs, judged.where("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates, and one of repeated rows."""
    groups = near_duplicates.near_duplicate_groups(docs).checkpoint()
    single = without_ids(docs, groups.where("not kept"))
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = single.join(broadcast_if_small(repeated, 16), "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return without_ids(single, repeated).unionByName(once)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold ten words running of a benchmark item."""
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark")).checkpoint()
    return without_ids(docs, found.where(F.size("hits") > 0))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the mixture as token files and list its documents as the files hold them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return token_files.read_token_files(token_files.write_token_files(docs, new_run_dir(spark, "tokens"), tokenizer))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("mixture", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = new_run_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
