"""A quality classifier: a factorisation machine over words, structure and metadata.

Besides a weight for each feature, a factorisation machine gives each a short vector, and
pairs of features interact by the inner product of theirs. The sum over all pairs is half
the difference between the squared sum and the sum of squares, so a score takes time in
proportion to the features of a document, not to their pairs (Rendle, 2010).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_FEATURES, FACTORS = 1024, 4
#: Labelled documents that a fit uses at most, about.
SAMPLE_ROWS = 20_000


def _share(pattern: str) -> Column:
    """The share of the text's characters that remain when ``pattern`` is removed."""
    return F.length(F.regexp_replace("_text", pattern, "")) / F.greatest(F.length("_text"), F.lit(1))


def _features(docs: DataFrame) -> DataFrame:
    words = F.col("_words")
    lines = F.split("_text", "\n")
    return (docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_words", F.split(F.lower("_text"), r"\s+"))
            .withColumns({
                "_structure": array_to_vector(F.array(
                    _share(r"\P{Lu}+"), _share(r"[\p{L}\p{N}\s.,]+"), _share(r"\P{N}+"), _share(r"\S+"),
                    F.size(F.array_distinct(words)) / F.size(words), F.size(F.array_distinct(lines)) / F.size(lines),
                    F.size(words) / F.greatest(F.length("_text"), F.lit(1)))),
                # The length that came with the document, or else its text's.
                "_length": F.log1p(F.greatest(F.coalesce("n_chars", F.length("_text")), F.lit(0)).cast("double")) / 10}))


def fit_quality(labelled: DataFrame, iterations: int = 60) -> PipelineModel | None:
    """Fit on ``text, n_chars, label`` (1 for good texts); pass a bounded sample of rows.

    Null and empty texts are rows like others. Without rows of both labels there is nothing
    to tell apart, and no model.
    """
    machine = FMClassifier(featuresCol="_features", factorSize=FACTORS, stepSize=0.1, maxIter=iterations, seed=7,
                           predictionCol="_prediction", rawPredictionCol="_raw", probabilityCol="_probability")
    stages = [HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_FEATURES),
              Normalizer(inputCol="_counts", outputCol="_shares"),
              VectorAssembler(inputCols=["_shares", "_structure", "_length"], outputCol="_features"), machine]
    # One partition for each few thousand rows: an iteration is a job, and its tasks are short.
    rows = _features(labelled.select("text", "n_chars", "label")).repartition(6).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return Pipeline(stages=stages).fit(rows)
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for texts likelier to be good, from each whole ``text``.

    Every row gets a score, null and empty texts too. ``n_chars`` may be null. An input column
    ``score`` is replaced; all others are kept. Without a model every text scores 0.5, and an
    empty table gives no rows.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "score"]
    return model.transform(_features(docs)).select(*kept, vector_to_array("_probability")[1].alias("score"))
