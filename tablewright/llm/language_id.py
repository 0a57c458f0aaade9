"""Language identification by rank-order profiles of character n-grams.

Every language is described by its most frequent one- to three-letter sequences, in order
of frequency. A document gets the same kind of list, and its language is the one whose
list it disturbs least: the out-of-place distance sums how far each sequence stands from
its place in the language's list (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.memory import bound_batches, tidied

UNDETERMINED = "und"
PROFILE_SIZE = 400
#: Characters whose n-grams are counted at a time; each takes about 70 bytes meanwhile.
SLICE = 100_000


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter and 0 (a word boundary) if not."""
    points = np.arange(0x110000, dtype=np.int64)
    points[[not chr(p).isalpha() for p in range(0x110000)]] = 0
    return points


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text, as integers in ascending order, and their counts.

    Case is ignored; everything but letters is a boundary, which n-grams may start or end
    with but not hold in the middle. A text without letters has none.
    """
    text, slices = f" {text.lower()} ", []
    for at in range(0, len(text) - 1, SLICE):  # a slice has the n-grams that start in it, and so two characters more
        c = _letters()[np.frombuffer(text[at:at + SLICE + 2].encode("utf-32-le", "surrogatepass"), np.uint32)]
        one, two, three = c[:SLICE], ((c[:-1] << 21) | c[1:])[:SLICE], (c[:-2] << 42) | (c[1:-1] << 21) | c[2:]
        held = c != 0
        # 2-grams are marked by a bit that no letter uses, so that boundary + letter is not that letter.
        slices.append(np.unique(np.concatenate([one[held[:SLICE]], two[(held[:-1] | held[1:])[:SLICE]] | (1 << 62),
                                                three[held[1:-1]]]), return_counts=True))
    if len(slices) == 1:
        return slices[0]
    grams, place = np.unique(np.concatenate([g for g, _ in slices]), return_inverse=True)
    counts = np.zeros(len(grams), np.int64)
    np.add.at(counts, place, np.concatenate([n for _, n in slices]))
    return grams, counts


def _ranked(text: str, size: int) -> np.ndarray:
    """A text's most frequent n-grams, most frequent first, ties by n-gram."""
    grams, counts = ngram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """Learn from columns ``text, lang``: the ``size`` most frequent n-grams of each language.

    Every labelled row counts; each task sums its batches before the shuffle. Rows with a
    null text or language teach nothing. What reaches the driver is ``size`` numbers a language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in tidied(batches):
            for lang, texts in pdf.groupby("lang")["text"]:
                # About a million characters at a time keep the joined texts small.
                block = np.cumsum(texts.str.len()) // 1_000_000
                for _, some in texts.groupby(block):
                    grams, n = ngram_counts(" ".join(some))
                    yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

    bound_batches(labelled.sparkSession)
    counts = (labelled.select("text", "lang").dropna().mapInPandas(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    lists: dict[str, list] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.place)):
        lists.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, np.int64) for lang, grams in lists.items()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole ``text``.

    ``score`` is 1 for a text whose n-grams stand exactly where the language has them and 0
    for one that shares none. A null text, a text without letters, and any text when there
    are no profiles get ``und`` and 0. Equally near languages: the first in the alphabet.
    Columns of the input with one of the two names are replaced; all others are kept.
    """
    bound_batches(docs.sparkSession)
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
    places = np.full((len(known) + 1, len(langs)), -1, np.int32)
    for k, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def predict(text: str | None) -> tuple[str, float]:
        grams = _ranked(text, size) if text and langs else ()
        if not len(grams):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        at[known[at] != grams] = len(known)
        theirs = places[at]
        moved = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(np.argmin(moved))
        return langs[best], float(1 - moved[best] / (size * len(grams)))

    @F.pandas_udf("lang_pred string, score double")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in tidied(batches):
            yield pd.DataFrame([predict(t) for t in texts], columns=["lang_pred", "score"])

    return (docs.withColumn("_language", found("text"))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
            .drop("_language"))
