"""Phrase collocations from truncated suffix trees that are built group by group.

Every word starts a suffix of its text; the phrases of a corpus are the beginnings of its
suffixes, and how often a phrase occurs is the number of leaves below it in their tree. The
tree of a corpus fits nowhere, so it is partitioned vertically (after Mansour et al., "ERA:
Efficient Serial and Parallel Suffix Tree Construction", VLDB 2011): a group takes the suffixes
between two beginnings, which a sample places so that all groups are about as large, and each
group's subtree is built on its own. Suffixes are cut after five words, or earlier, before a
pair of words that is too rare to be part of any phrase asked for.

A phrase is scored by its weakest cut: how much likelier its two parts meet than words
drawn at random. All arithmetic is on whole numbers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.memory import tidied
from tablewright.session import run_dir

LONGEST = 5
LEAST = 100
TOP = 2000
#: Suffixes in a group, about.
GROUP_SUFFIXES = 400_000
#: Bits of the filter of frequent pairs: 16 MB, whatever the corpus. A full filter costs time, not results.
FILTER_BITS = 1 << 27
#: Bytes of text that are split into words at a time.
STRETCH = 4_000_000

UNKNOWN_LANGUAGE = "und"
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
SUFFIX = "lang string, " + ", ".join(f"{w} string" for w in WORDS) + ", n long"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
_TOKEN = re.compile(rb"[^ \t\n]+|\n")
_GAP = re.compile(rb"[ \t\n]")
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def _stretches(texts: pd.Series, ahead: int) -> Iterator[tuple[np.ndarray, list[bytes], int]]:
    """Word numbers of texts, in stretches of bounded length.

    Yields the numbers, the word of each number, and how many positions of the stretch count;
    the ``ahead`` words behind those come again. Number 0 is the end of a piece of text.
    """
    data = "\n".join(texts).encode().translate(_PLAIN)
    at, kept = 0, []
    while at < len(data):
        gap = _GAP.search(data, at + STRETCH)
        end = gap.start() if gap else len(data)
        words = kept + _TOKEN.findall(data, at, end)
        own = len(words) if end == len(data) else max(0, len(words) - ahead)
        number: dict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        number[b"\n"]
        yield np.fromiter(map(number.__getitem__, words), np.int64, len(words)), list(number), own
        at, kept = end, words[own:]


def _pairs(numbers: np.ndarray, words: list[bytes], lang: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each pair of neighbouring words, and whether both are words."""
    seed = xxhash.xxh3_64_intdigest(lang)
    of_word = np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))[numbers]
    mixed = (of_word[:-1] * _GOLD) ^ (of_word[1:] >> np.uint64(1))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _GOLD
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64), (numbers[:-1] > 0) & (numbers[1:] > 0)


def _by_language(count: Callable[[pd.Series, str], Iterator[pd.DataFrame]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in tidied(batches):
            for lang, texts in pdf.groupby("lang")["text"]:
                yield from count(texts, lang)
    return run


def _count_pairs(texts: pd.Series, lang: str) -> Iterator[pd.DataFrame]:
    for numbers, words, own in _stretches(texts, 1):
        if len(numbers) > 1:
            pair, real = _pairs(numbers, words, lang)
            found, n = np.unique(pair[:own][real[:own]], return_counts=True)
            yield pd.DataFrame({"pair": found, "n": n})


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A filter over all pairs of neighbouring words that occur ``least`` times or more.

    Pairs are counted by hash, so a rare one may pass; a frequent one always does.
    """
    counts = texts.mapInPandas(_by_language(_count_pairs), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    slot = F.col("pair").bitwiseAND(FILTER_BITS - 1)
    cells = (counts.where(F.col("n") >= least).select(slot.alias("slot"))
             .groupBy(F.expr("cast(slot div 64 as int)").alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas())  # 2 million rows at most
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def truncated_suffixes(texts: DataFrame, least: int) -> DataFrame:
    """The suffixes of all texts up to where no frequent phrase goes on, with counts.

    Columns ``lang, w1 .. w5, n``; the words behind the end are empty. Equal suffixes of a
    stretch of text are one row, so a suffix comes once for each stretch at most.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least))

    def count(series: pd.Series, lang: str) -> Iterator[pd.DataFrame]:
        bits, steps = frequent.value, np.arange(LONGEST)
        for numbers, words, own in _stretches(series, LONGEST):
            goes_on = np.zeros((LONGEST, len(numbers)), bool)
            goes_on[0] = numbers > 0
            if len(numbers) > 1:
                pair, real = _pairs(numbers, words, lang)
                slot = (pair & (FILTER_BITS - 1)).view(np.uint64)
                joined = np.zeros(len(numbers) + LONGEST, bool)
                joined[:len(pair)] = real & (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
                for k in range(1, LONGEST):
                    goes_on[k] = goes_on[k - 1] & joined[k - 1:k - 1 + len(numbers)]
            name = np.array(["", *(w.decode() for w in words[1:])], object)
            alone = np.bincount(numbers[:own][goes_on[0, :own] & ~goes_on[1, :own]], minlength=len(words))
            single = np.flatnonzero(alone)
            at = np.flatnonzero(goes_on[1, :own])
            rows = np.append(numbers, np.zeros(LONGEST, np.int64))[at[:, None] + steps] * goes_on[:, at].T
            rows = rows[np.lexsort(rows.T[::-1])]
            starts = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))) if len(rows) else at
            rows = np.concatenate([np.pad(single[:, None], ((0, 0), (0, LONGEST - 1))), rows[starts]])
            n = np.concatenate([alone[single], np.diff(np.append(starts, len(at)))])
            yield pd.DataFrame({"lang": lang, **{w: name[rows[:, k]] for k, w in enumerate(WORDS)}, "n": n})

    return texts.mapInPandas(_by_language(count), SUFFIX)


def phrase_counts(suffixes: DataFrame, least: int, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``lang, phrase, words, a``: all phrases of one to five words that occur ``least`` times or more.

    A group's suffixes come in order, so its subtree is walked, not stored: each node's
    leaves follow each other. A node that the edge of a group or batch cuts is told in parts,
    which are added up at the end. So a common beginning may be spread over many groups.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if not len(pdf):
                continue
            n = pdf["n"].to_numpy()
            path = [pdf[c].to_numpy(object) for c in ("lang", *WORDS)]
            begins = np.append(True, path[0][1:] != path[0][:-1])
            for depth in range(1, LONGEST + 1):
                begins[1:] |= path[depth][1:] != path[depth][:-1]
                node = np.flatnonzero(begins)
                leaves = np.add.reduceat(n, node)
                told = leaves >= least
                told[[0, -1]] = True
                told &= path[depth][node] != ""
                at = node[told]
                if len(at):
                    yield pd.DataFrame({"lang": path[0][at], "phrase": [" ".join(p) for p in zip(*(w[at] for w in path[1:depth + 1]))],
                                        "words": depth, "n": leaves[told]})

    count = max(1, -(-suffixes.count() // group_suffixes))
    groups = suffixes.repartitionByRange(count, "lang", *WORDS).sortWithinPartitions("lang", *WORDS)
    nodes = groups.mapInPandas(walk, "lang string, phrase string, words int, n long")
    return (nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= least))


def _part(words: Column) -> Column:
    """The phrase's first words, or with a negative number its last ones."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)


def _whole(column: str) -> Column:
    """Counts as decimals, whose products are exact beyond 64 bits."""
    return F.col(column).cast("decimal(16,0)")


def mine_collocations(docs: DataFrame, least: int = LEAST, top: int = TOP, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The phrases of two to five words whose parts belong together most, for each language.

    ``docs`` has ``text, lang``; a null language is ``und``, a null text is empty. A-Z are
    lower-cased, texts are split at ``.,;:!?`` and line breaks, and words at spaces and tabs.
    A phrase needs ``least`` occurrences, overlapping ones included, and is left out if a
    longer phrase holds it each time. Returns ``lang, rank, phrase, a, l, r, n, score``: its
    count, those of its two parts at the weakest cut, the language's words, and
    ``floor(1000 * a * n / (l * r))``; ties go to the more frequent phrase, then to the first
    in byte order. Repeated rows count each time. Other columns are not read, and tables
    without text or frequent phrases give no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text").where("text != ''")
    truncated_suffixes(texts, least).write.parquet(f"{folder}/suffixes")
    written = spark.read.parquet(f"{folder}/suffixes")
    # Most suffixes are single words. Added up first, each is one leaf of the tree.
    written.where("w2 = ''").groupBy("lang", "w1").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words").withColumns({w: F.lit("") for w in WORDS[1:]})
    suffixes = written.where("w2 != ''").unionByName(words)
    phrase_counts(suffixes, least, group_suffixes).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")

    # If a longer phrase holds this one each time, so does one that is longer by a single word.
    shorter = F.array(_part(F.col("words") - 1), _part(1 - F.col("words")))
    covered = phrases.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "a").distinct()
    kept = phrases.where("words > 1").join(covered, ["lang", "phrase", "a"], "left_anti")

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns({
        "head": _part(F.col("cut")), "tail": _part(F.col("cut") - F.col("words"))})
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    sizes = suffixes.groupBy("lang").agg(F.sum("n").alias("n"))
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(sizes, "lang").withColumns({
        "_above": F.lit(1000).cast("decimal(4,0)") * (_whole("a") * _whole("n")), "_below": _whole("l") * _whole("r")})
    weakest = (scored.withColumn("score", F.expr("_above div _below")).groupBy("lang", "phrase", "a", "n")
               .agg(F.min(F.struct("score", "cut", "l", "r")).alias("at")))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "at.l", "at.r", "n", "at.score"))
