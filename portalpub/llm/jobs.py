"""The corpus operators over a folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.llm import decontamination, language_id, mixing, near_duplicates, neighbours, phrases, quality, repeated_passages, set_join, sharding, token_files, vector_codes, warc
from portalpub.llm.joins import broadcast_if_small
from portalpub.session import new_run_dir, work_root
from portalpub.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as a web archive without repeated payloads, and describe each capture as read back."""
    path = new_run_dir(spark, "archive")
    token = warc.write_archive(read_table(spark, tables_dir, "pages"), path)
    return warc.describe_captures(warc.read_archive(spark, path, token))


def plan_source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture of all sources by weight takes of each document."""
    plan = mixing.plan_mixture(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes, each a run of document ids."""
    work_root(spark)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    ).checkpoint()
    return sharding.balanced_shards(sizes, ["doc_id"], "size", 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize all documents into binary files and list them as the files hold them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    manifest = token_files.write_token_files(read_table(spark, tables_dir, "documents"), new_run_dir(spark, "tokens"), tokenizer)
    return token_files.read_token_files(manifest)


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose runs of five words agree by three quarters."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of low quality or toxic, by its text and its source."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_documents(docs, model, host="source", path="lang")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold runs of ten words of benchmark items, and of which items."""
    found = decontamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda total, run: total + run["stop"] - run["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every string of 200 bytes that starts twice in the corpus out of all documents."""
    cut = repeated_passages.cut_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256"
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all embeddings to every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join all documents whose runs of five words agree by four fifths, and name each one's component."""
    return set_join.similar_documents(read_table(spark, tables_dir, "documents"))


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all embeddings in eight bytes each, with the error of each and of all that share its label."""
    encoded, books = vector_codes.encode_vectors(read_table(spark, tables_dir, "embeddings"))
    digests = [F.when(F.col("length") == length, hashlib.sha256(",".join(
        str(x) for part in parts for entry in part for x in entry.tolist()).encode()).hexdigest()) for length, parts in books.items()]
    labels = encoded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    labels = broadcast_if_small(labels, 32 + F.coalesce(F.octet_length("same"), F.lit(0)))
    return encoded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.coalesce(*digests).alias("codebooks_sha256")
    )


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language that occur a hundred times in all documents."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
