"""The corpus pipeline: from raw documents to token ids.

Each stage works on all documents that the one before it kept. Between stages the documents
are written as Parquet to the session's shared folder, so a lost executor repeats one stage
at most. ``sf_dir`` is the data folder with the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import toxicity
from tablewright.llm.decontamination import mark_contamination
from tablewright.llm.labelled import labelled_sample
from tablewright.llm.language_id import UNDETERMINED, identify_language, language_profiles
from tablewright.llm.near_dedup import drop_near_duplicates
from tablewright.llm.queries import tokenizer_file
from tablewright.llm.sentencepiece_codec import encode_texts
from tablewright.session import run_dir
from tablewright.sources.tables import load_table

#: A text whose n-grams stand so far from every language's is not prose in any of them.
LEAST_LANGUAGE_SCORE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters and those like none of the languages; set ``lang`` to what was found."""
    found = identify_language(docs, language_profiles(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, by a model of the labelled ones among them."""
    model = toxicity.fit_toxicity(labelled_sample(docs, load_table(spark, sf_dir, "labels"), "toxic", toxicity.SAMPLE_ROWS))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages with a twentieth of their words or more."""
    return mark_contamination(docs, load_table(spark, sf_dir, "benchmark")).where("not contaminated").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids."""
    encoded = encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "exact")


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder, docs = run_dir(spark, "corpus-pipeline"), load_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
