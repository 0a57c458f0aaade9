"""Near-duplicate documents by BagMinHash signatures and a check of the true overlap.

A text is a multiset of five-word shingles, and two texts are near-duplicates if their
weighted Jaccard similarity is 0.8 or more. Signatures (after Ertl, "BagMinHash", KDD 2018)
come from Poisson processes over the weight axis: a shingle that occurs w times owns the
stretch [0, w) of its axis, random points arrive on it over time, and each of the signature's
registers keeps the earliest point that falls to it. The chance that two texts agree in a
register equals their similarity. The axis is cut into stretches [0,1), [1,2), [2,4), ...,
so a shingle repeated a thousand times costs ten processes, not a thousand, and a process
stops once its next point would come too late for any register.

Bands of equal registers propose candidates; within each connected set of candidates the
shingles themselves are compared, and only pairs above the threshold are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.caching import Remembered
from tablewright.llm.grouping import by_group, group_runs
from tablewright.llm.memory import bound_batches, tidied
from tablewright.operators.components import connected_components
from tablewright.session import ensure_checkpoint_dir, run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 28 bands of 5 registers miss a pair at similarity 0.8 once in 60,000 times.
BANDS, BAND_ROWS = 28, 5
REGISTERS = BANDS * BAND_ROWS
#: Documents and characters of one group of candidates that are compared in one task.
BLOCK_DOCS, BLOCK_CHARS = 1_500, 12_000_000

_GOLD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: turns distinct integers into independent-looking ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    """Uniform numbers in (0, 1) from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def shingles(text: str, hashes: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text of space-separated words, as hashes, and their counts.

    A text of fewer words than a shingle has one shingle: itself.
    """
    words = text.split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - SHINGLE_WORDS + 1) if len(h) else 0
    rolled = np.full(n, len(words) if len(words) < SHINGLE_WORDS else 0, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(h))):
        rolled = rolled * _GOLD + h[k:k + n]
    return np.unique(_mix(rolled), return_counts=True)


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int,
               registers: int = REGISTERS, patience: float = 4.0) -> np.ndarray:
    """BagMinHash signatures, one row for each of ``n_docs`` multisets.

    The k-th element, a hashed shingle with a whole ``weight``, belongs to multiset ``doc[k]``.
    Every multiset needs an element.
    """
    total = np.bincount(doc, weight, n_docs)
    # A process of rate 1 a unit of weight and register has filled all but a few of the
    # registers by then; texts with an empty one are done again with more patience.
    deadline = (np.log(registers) + patience) / np.maximum(total, 1)
    earliest = np.full(n_docs * registers, np.inf)
    points: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    low, high = 0, 1
    while True:
        chosen = np.flatnonzero(weight > low)
        if not len(chosen):
            break
        of, top = doc[chosen], weight[chosen]
        seed = _mix(shingle[chosen] + np.uint64(low * int(_GOLD) % 2 ** 64))
        time = np.zeros(len(chosen))
        while len(seed):
            seed = _mix(seed + _GOLD)
            time = time - np.log(_unit(seed)) / (registers * (high - low))
            soon = time <= deadline[of]
            seed, time, of, top = seed[soon], time[soon], of[soon], top[soon]
            where = _mix(seed ^ _GOLD)
            owned = low + (high - low) * _unit(where) < top
            at = of[owned] * registers + (_mix(where[owned]) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(earliest, at, time[owned])
            points.append((at, time[owned], where[owned]))
        low, high = high, high * 2
    out = np.zeros(n_docs * registers, np.uint64)
    for at, time, name in points:
        first = earliest[at] == time
        out[at[first]] = name[first]
    out = out.reshape(n_docs, registers)
    late = np.flatnonzero(np.isinf(earliest).reshape(n_docs, registers).any(axis=1) & (total > 0))
    if len(late):
        place = np.full(n_docs, -1)
        place[late] = np.arange(len(late))
        again = place[doc] >= 0
        out[late] = signatures(place[doc[again]], shingle[again], weight[again], len(late), registers, patience + 6)
    return out


def _bags(texts: pd.Series, limit: int = 100_000) -> Iterator[tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]]:
    """Shingles and signatures of texts, for some texts at a time to bound the memory."""
    hashes, held, size = Remembered(xxhash.xxh3_64_intdigest), [], 0
    for k, text in enumerate(texts):
        held.append(shingles(text, hashes))
        size += len(held[-1][0])
        if size >= limit or k == len(texts) - 1:
            doc = np.repeat(np.arange(len(held)), [len(s) for s, _ in held])
            yield held, signatures(doc, np.concatenate([s for s, _ in held]),
                                   np.concatenate([n for _, n in held]), len(held))
            held, size = [], 0


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A 64-bit value for each band of each text's signature."""
    for pdf in tidied(batches):
        pdf = pdf.drop_duplicates("text_id")
        parts = [_mix(np.bitwise_xor.reduce(_mix(s.reshape(-1, BANDS, BAND_ROWS) + np.arange(BAND_ROWS, dtype=np.uint64)), axis=2)
                      + np.arange(BANDS, dtype=np.uint64)) for _, s in _bags(pdf["words"])]
        if parts:
            yield pd.DataFrame({"text_id": pdf["text_id"].to_numpy(), "bands": list(np.concatenate(parts).view(np.int64))})


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The weighted Jaccard similarity of two multisets, given as sorted elements and counts."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    return both / (a[1].sum() + b[1].sum() - both)


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the texts of each group and link each to the first of its near-duplicates.

    A pair is left out only if other pairs have joined its texts already, or if its signatures
    put it five standard errors below the threshold.
    """
    least = SIMILARITY - 5 * np.sqrt(SIMILARITY * (1 - SIMILARITY) / REGISTERS)
    for pdf in group_runs(tidied(batches), "task"):
        pdf = pdf.drop_duplicates("text_id")
        bags, marks = [], []
        for held, s in _bags(pdf["words"]):
            bags += held
            marks.append(s)
        if len(bags) < 2:
            continue
        marks, root = np.concatenate(marks), np.arange(len(bags))
        for i in range(1, len(bags)):
            alike = (marks[:i] == marks[i]).mean(axis=1)
            near = np.flatnonzero(alike >= least)
            for j in near[np.argsort(-alike[near], kind="stable")]:
                if root[i] != root[j] and overlap(bags[i], bags[j]) >= SIMILARITY:
                    root[root == max(root[i], root[j])] = min(root[i], root[j])
        joined = np.flatnonzero(root != np.arange(len(bags)))
        if len(joined):
            ids = pdf["text_id"].to_numpy()
            yield pd.DataFrame({"src": ids[joined], "dst": ids[root[joined]]})


def _words() -> Column:
    """The text's lower-case words between single spaces."""
    return F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " "))


def _text_id(words: Column) -> Column:
    """A digest that equal texts share; null for a text without words."""
    return F.when(words != "", F.unhex(F.md5(words)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal or near-duplicates, directly or through others.

    ``docs`` has ``doc_id, text``. Returns for each row ``doc_id, text_id, class_id`` (the
    smallest ``doc_id`` of its group), ``keeper_text_id`` (that document's) and ``kept``.
    Case, punctuation and spacing do not count. A text without words, null included, is
    alone in its group and kept. Rows with a null ``doc_id`` take part; a group of such rows
    only has a null ``class_id``. Repeated rows are kept or dropped together.

    Equal texts are compared once, whatever their number. A large group of different texts
    is cut into blocks, and every pair of blocks is compared in a task of its own.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")
    bound_batches(spark)
    texts = docs.select("doc_id", _words().alias("words")).withColumn("text_id", _text_id(F.col("words")))
    texts.select("doc_id", "text_id", F.length("words").alias("chars")).write.parquet(f"{folder}/ids")
    (texts.where("text_id is not null").select("text_id", "words")
     .mapInPandas(_bands, "text_id binary, bands array<long>").write.parquet(f"{folder}/bands"))
    ids = spark.read.parquet(f"{folder}/ids")
    distinct = ids.where("text_id is not null").groupBy("text_id").agg(
        F.min("doc_id").alias("first_id"), F.first("chars").alias("chars"))

    # Texts that share a band are tied to one of them, not to each other.
    band = spark.read.parquet(f"{folder}/bands").select("text_id", F.explode("bands").alias("band"))
    hubs = band.groupBy("band").agg(F.min("text_id").alias("hub"), F.max("text_id").alias("last")).where("hub != last")
    proposed = (band.join(hubs, "band").where("text_id != hub")
                .select(F.col("text_id").alias("src"), F.col("hub").alias("dst")).distinct())
    groups = _components(proposed)

    sizes = (groups.join(distinct, "text_id").groupBy("component")
             .agg(F.count("*").alias("texts"), F.sum("chars").alias("chars"))
             .select("component", F.greatest(F.ceil(F.col("texts") / BLOCK_DOCS), F.ceil(F.col("chars") / BLOCK_CHARS)).alias("blocks")))
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    tasks = (groups.join(sizes, "component").join(distinct.drop("chars"), "text_id")
             .withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("blocks = 1 or own != other")
             .select("text_id", "first_id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task")))
    same = (F.col("t.text_id") == F.col("k.text_id")) & F.col("t.doc_id").eqNullSafe(F.col("k.first_id"))
    compared = texts.alias("t").join(tasks.alias("k"), same).select("k.task", "t.text_id", "t.words")
    links = by_group(compared, "task").mapInPandas(_links, "src binary, dst binary")

    order = F.struct(F.col("first_id").isNull(), "first_id", "text_id")
    classes = (distinct.join(_components(links), "text_id", "left")
               .withColumn("component", F.coalesce("component", "text_id")))
    keepers = classes.groupBy("component").agg(F.min("first_id").alias("class_id"), F.min_by("text_id", order).alias("keeper_text_id"))
    classes = classes.join(keepers, "component").select("text_id", "class_id", "keeper_text_id")
    alone = F.col("text_id").isNull()
    return ids.drop("chars").join(classes, "text_id", "left").select(
        "doc_id", "text_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), "keeper_text_id",
        (alone | (F.col("text_id") == F.col("keeper_text_id")) & F.col("doc_id").eqNullSafe(F.col("class_id"))).alias("kept"))


def _components(edges: DataFrame) -> DataFrame:
    """``text_id, component`` of every end of an edge."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return connected_components(ends, edges).withColumnRenamed("node", "text_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of ``near_duplicates``, with all its columns, and every text without words."""
    keepers = near_duplicates(docs).where("kept and text_id is not null").select("text_id", "doc_id").distinct()
    texts = docs.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    wordless = docs.where(~F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}]"), F.lit(False)))
    same = (F.col("d._text_id") == F.col("k.text_id")) & F.col("d.doc_id").eqNullSafe(F.col("k.doc_id"))
    return (texts.withColumn("_text_id", _text_id(_words())).alias("d").join(keepers.alias("k"), same, "left_semi").dropDuplicates(["_text_id", "doc_id"])
            .drop("_text_id").unionByName(wordless))
