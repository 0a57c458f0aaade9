"""The jobs of this package over the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` holds
``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet datasets.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import quality, toxicity
from tablewright.llm.collocations import mine_collocations
from tablewright.llm.decontamination import mark_contamination
from tablewright.llm.embedding_dedup import link_vectors
from tablewright.llm.labelled import id_remainder, labelled_sample
from tablewright.llm.language_id import identify_language, language_profiles
from tablewright.llm.near_dedup import near_duplicates
from tablewright.llm.personal_data import KINDS, find_personal_data
from tablewright.llm.sentencepiece_codec import encode_texts
from tablewright.llm.sharding import assign_shards, text_bytes
from tablewright.llm.token_alignment import align_tokens, judge_links
from tablewright.llm.warc_archive import read_archive, write_archive
from tablewright.session import run_dir
from tablewright.sources.tables import load_table

SHARDS = 8


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(divisor: int, remainder: int) -> Column:
    """Whether a document is kept from training; one without an id is never trained on."""
    return F.coalesce(id_remainder(divisor) == remainder, F.lit(True))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", F.size("ids").alias("n_tokens"), "ids", "exact")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicates(load_table(spark, data_dir, "documents")).select("doc_id", "class_id", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to eight shards whose row counts differ by one at most."""
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", (text_bytes() + 1).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors with equal labels linked at a cosine of 0.98 or more, and the one of each group to keep."""
    return link_vectors(load_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(5, 0))
    profiles = language_profiles(docs.where("not held_out"))
    return identify_language(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to a web archive and read back."""
    folder = run_dir(spark, "web-archive")
    write_archive(load_table(spark, data_dir, "pages"), folder, captured_at="2024-01-01T00:00:00Z")
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contamination(docs, load_table(spark, data_dir, "benchmark")).drop("text", "hit_spans")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels of two thirds of them."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars").withColumn("held_out", _held_out(3, 1))
    sample = labelled_sample(docs.where("not held_out"), load_table(spark, data_dir, "labels"), "quality", quality.SAMPLE_ROWS)
    return _scores(quality.score_quality(docs, quality.fit_quality(sample)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels of four fifths of them."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", _held_out(5, 0))
    sample = labelled_sample(docs.where("not held_out"), load_table(spark, data_dir, "labels"), "toxic", toxicity.SAMPLE_ROWS)
    return _scores(toxicity.score_toxicity(docs, toxicity.fit_toxicity(sample)))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level tokenizer's tokens and a piece model's match in every document."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    judged = judge_links(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs", "times"))
    return judged.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts and a digest of what has a fixed form, and all spans."""
    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(load_table(spark, data_dir, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_collocations(load_table(spark, data_dir, "documents"))


def _scores(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
