"""A toxicity classifier by weak supervision.

Many simple voters look at a text: words and word beginnings that toxic texts use, and
patterns such as shouting. No single one is trusted. A generative label model works out from
their votes alone how often each fires on toxic and on clean texts, discounts voters that
agree more than their accuracy explains, and gives every text a posterior label. A linear
classifier over all words then learns from these labels, and so finds words no voter knows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.caching import Remembered
from tablewright.llm.memory import bound_batches, tidied

WORD = re.compile(r"[^\W\d_]+")
#: Labelled documents that a fit uses at most, about, and lexicon voters.
SAMPLE_ROWS, VOTERS = 10_000, 60
#: Terms that the classifier weighs at most: those likeliest to matter.
TERMS = 2_000

#: Signs of a heated tone, as patterns over the original text.
PATTERNS = {
    "shouting": r"(?:\b\p{Lu}{2,}\b\W+){3}",
    "exclamations": r"!{2,}",
    "addressed insult": r"(?i)\byou(?:'re| are)? (?:an? )?(?:\p{L}+ )?(?:idiot|moron|loser|fool|clown|liar)\b",
    "masked swearing": r"\b\p{L}+\*{2,}\p{L}*",
}


def _terms() -> Column:
    """A text's distinct words, each with a closing ``$``, and their beginnings of four to eight letters."""
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\P{L}+"))
    starts = F.transform(F.filter(words, lambda w: F.length(w) > 3), lambda w: F.transform(
        F.sequence(F.lit(4), F.least(F.length(w), F.lit(8))), lambda n: F.left(w, n)))
    return F.concat(F.transform(words, lambda w: F.concat(w, F.lit("$"))), F.array_distinct(F.flatten(starts)))


def telling_terms(sample: DataFrame) -> list[str]:
    """The terms that speak most for toxic texts, best first, given ``_terms, label``."""
    texts = sample.groupBy("label").count().collect()
    toxic, clean = (max(1, sum(r["count"] for r in texts if r.label == y)) for y in (1, 0))
    counts = (sample.select("label", F.explode("_terms").alias("term")).groupBy("term")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    # How much likelier a toxic text has the term, times the texts that show it.
    gain = F.col("toxic") * F.log((F.col("toxic") + 0.5) / toxic / ((F.col("clean") + 0.5) / clean))
    # Among a million terms, chance alone lets one reach a gain of about 14.
    likely = counts.where((gain > 15) & (F.col("toxic") / toxic > 5 * F.col("clean") / clean))
    return [row.term for row in likely.orderBy(F.desc(gain), "term").limit(TERMS).collect()]


def choose_voters(terms: list[str]) -> list[str]:
    """The best terms of which none begins another, so that each voter stands for a word of its own."""
    stems: list[str] = []
    for term in terms:
        if len(stems) < VOTERS and not any(s.startswith(term.rstrip("$")) or term.startswith(s.rstrip("$")) for s in stems):
            stems.append(term)
    return stems


def label_model(votes: np.ndarray, leaning: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Fit voters' accuracies without labels; returns the log-odds that each vote adds.

    ``votes`` has a row for each text and a column for each voter, 1 where it votes;
    ``leaning`` is 1 for voters that call a text toxic and -1 for those that call it clean.
    A voter that says nothing tells nothing: it may know another language. Expectation
    maximisation alternates between the texts' posteriors and each voter's accuracy, the
    share of its votes that the posteriors confirm. Voters for clean are trusted at 0.98. Evidence is divided by how much a voter
    repeats others, one plus the correlations that the two classes leave unexplained.
    """
    accuracy = np.where(leaning > 0, 0.8, 0.98)
    for _ in range(rounds):
        evidence = leaning * np.log(accuracy / (1 - accuracy))
        posterior = 1 / (1 + np.exp(-np.clip(votes @ evidence, -30, 30)))
        for_toxic, for_clean = posterior @ votes, (1 - posterior) @ votes
        # Votes for clean keep their accuracy, and no voter is worse than chance: this tells the classes apart.
        accuracy = np.where(leaning > 0, np.clip((for_toxic + 0.8) / (for_toxic + for_clean + 1), 0.5, 0.98), accuracy)
    rest = votes - np.outer(posterior, for_toxic / (posterior.sum() + 1)) - np.outer(1 - posterior, for_clean / ((1 - posterior).sum() + 1))
    spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
    shared = rest.T @ rest / len(votes) / np.outer(spread, spread)
    np.fill_diagonal(shared, 1)
    return evidence / np.where(shared > 0.1, shared, 0).sum(axis=0)


@dataclass
class ToxicityModel:
    """A linear model over the terms that occur in a text; terms without a weight do not matter."""

    intercept: float
    weights: dict[str, float]

    def terms_of(self, word: str) -> tuple[str, ...]:
        return tuple(t for t in (f"{word}$", *(word[:n] for n in range(4, min(len(word), 8) + 1))) if t in self.weights)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``text, label`` (1 for toxic); pass a bounded sample of rows.

    The labels serve to find the lexicon only; what the classifier learns are the label
    model's posteriors. Without toxic rows there is no lexicon, and every text counts as clean.
    """
    sample = labelled.select("text", "label").withColumn("_terms", _terms()).repartition(12).persist()
    try:
        terms = telling_terms(sample)
        if not terms:
            return ToxicityModel(-3.0, {})
        lexicon = F.lit(choose_voters(terms))
        patterns = F.array(*[F.coalesce(F.col("text").rlike(p), F.lit(False)).cast("double") for p in PATTERNS.values()])
        known = F.transform(lexicon, lambda term: F.array_contains("_terms", term).cast("double"))
        silence = F.array((~F.arrays_overlap("_terms", lexicon)).cast("double"))  # none of the lexicon: a vote for clean
        votes = sample.select("_terms", F.concat(patterns, known, silence).alias("votes")).persist()
        # A few dozen numbers for each row of the bounded sample.
        seen = np.stack(votes.select("votes").toPandas()["votes"].to_numpy())
        evidence = label_model(seen, np.array([1.0] * (seen.shape[1] - 1) + [-1.0]))
        odds = F.aggregate(F.zip_with("votes", F.lit(evidence.tolist()), lambda v, e: v * e), F.lit(0.0), lambda a, b: a + b)
        posterior = 1 / (1 + F.exp(-odds))
        soft = votes.select("_terms", F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), posterior.alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (1 - posterior).alias("weight")))).alias("as")).select("_terms", "as.*").where("weight > 0.02")
        counted = CountVectorizerModel.from_vocabulary(terms, inputCol="_terms", outputCol="features")
        counted.setBinary(True)
        linear = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=40).fit(counted.transform(soft))
        return ToxicityModel(linear.intercept, dict(zip(terms, linear.coefficients.toArray().tolist())))
    finally:
        sample.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for texts likelier to be toxic, from each whole ``text``.

    Every row gets a score, null and empty texts too. An input column ``score`` is replaced;
    all others are kept.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Remembered(model.terms_of)
        for texts in tidied(batches):
            odds = [model.intercept + sum(model.weights[t] for t in {t for w in set(WORD.findall((text or "").lower())) for t in terms[w]})
                    for text in texts]
            yield pd.Series(1 / (1 + np.exp(-np.array(odds, float))))

    return docs.withColumn("score", score("text"))
