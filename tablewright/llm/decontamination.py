"""Benchmark decontamination: find the test passages that documents repeat.

A window is a run of consecutive words of a benchmark item. All windows go into one
Aho-Corasick automaton; each document is scanned once, and every word inside an occurrence
is marked. Words, not characters, are the automaton's letters: each benchmark word becomes
one code point, so a 13-word window is a 13-letter string and a hit names word positions,
which the tokeniser's offsets turn back into character positions of the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.memory import bound_batches, tidied

#: A word is a run of digits, letters and anything outside ASCII; only A-Z is lower-cased.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 13
#: Benchmark words in one automaton; it takes about 100 bytes for each word of a window.
BLOCK_WORDS = 100_000
#: Characters of documents that a task holds while it goes through the automata.
SLAB_CHARS = 32_000_000

RESULT = ("n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
          "hit_spans array<struct<start:int,end:int>>")
FIELDS = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated", "hit_spans"]


def _lower_ascii(text: str) -> str:
    """``bytes.lower`` changes A-Z alone, so every character keeps its position."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(_lower_ascii(text)) if text else []


def _code(k: int) -> str:
    """The code point of the k-th word of a vocabulary; 0 stands for unknown words."""
    return chr(k if k < 0xD800 else k + 0x800)


def build_automaton(items: list[tuple[str, str]], window: int) -> tuple[dict[str, str], ahocorasick.Automaton]:
    """The words' code points, and the automaton of all windows of ``(item_id, text)`` pairs."""
    codes: dict[str, str] = {}
    owners: dict[str, set[str]] = {}
    for item, text in items:
        line = "".join([codes.setdefault(w, _code(len(codes) + 1)) for w in words_of(text)])
        for at in range(max(1, len(line) - window + 1) if line else 0):
            owners.setdefault(line[at:at + window], set()).add(item)
    found = ahocorasick.Automaton()
    for line, of in owners.items():
        found.add_word(line, (len(line), of))
    found.make_automaton()
    return codes, found


def _blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of bounded size, each item whole; at least one, maybe empty, block."""
    block, size, any_block = [], 0, False
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").dropna().toLocalIterator():
        block.append((item, text))
        size += len(words_of(text))
        if size >= block_words:
            yield block
            block, size, any_block = [], 0, True
    if block or not any_block:
        yield block


def _slabs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    held, size = [], 0
    for texts in batches:
        held.append(texts)
        size += int(texts.str.len().sum())
        if size >= SLAB_CHARS:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


class _Hits:
    """What one document repeats: word ranges and item ids, gathered over all automata."""

    def __init__(self, text: str | None):
        self.text, self.n_words, self.ranges, self.items = text, 0, [], set()

    def scan(self, codes: dict[str, str], automaton: ahocorasick.Automaton) -> None:
        words = words_of(self.text)
        self.n_words = len(words)
        if codes and words:
            for last, (length, owners) in automaton.iter("".join([codes.get(w, "\0") for w in words])):
                self.ranges.append((last - length + 1, last + 1))
                self.items |= owners

    def row(self, one_in: int) -> tuple:
        marked = np.zeros(self.n_words + 2, np.int8)
        for a, b in self.ranges:
            marked[a + 1:b + 1] = 1
        n_hit, spans = int(marked.sum()), []
        if n_hit:
            turns = np.flatnonzero(np.diff(marked))
            at = [m.span() for m in WORD.finditer(_lower_ascii(self.text))]
            spans = [{"start": at[a][0], "end": at[b - 1][1]} for a, b in zip(turns[::2], turns[1::2])]
        digest = hashlib.sha256(",".join(sorted(self.items)).encode()).hexdigest()
        return self.n_words, n_hit, len(self.items), digest, n_hit > 0 and one_in * n_hit >= self.n_words, spans


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = 20,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to every row of ``docs`` what its whole ``text`` repeats of ``benchmark (item_id, text)``.

    ``n_words``; ``n_hit``, words inside an occurrence of a window; ``n_items``, items with
    occurring windows; ``items_sha256`` of their ids, sorted as text and joined by commas;
    ``contaminated``, true if at least one word in ``one_in`` is hit; ``hit_spans``, the hit
    character ranges of the original text. Items shorter than ``window`` words are one window.
    Null and wordless texts have no words and no hits, items with a null id or text are left
    out, and an empty benchmark hits nothing. Input columns with these names are replaced.

    A benchmark beyond ``block_words`` is split into several automata. A task then takes them
    one after another for each slab of documents, so its memory does not grow with the benchmark.
    """
    bound_batches(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in _blocks(benchmark, block_words)]

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        only = build_automaton(blocks[0].value, window) if len(blocks) == 1 else None
        for texts in tidied(batches if only else _slabs(batches)):
            hits = [_Hits(text) for text in texts]
            for block in blocks:
                codes, automaton = only or build_automaton(block.value, window)
                for h in hits:
                    h.scan(codes, automaton)
            yield pd.DataFrame([h.row(one_in) for h in hits], columns=FIELDS)

    return (docs.withColumn("_found", scan("text"))
            .withColumns({name: F.col(f"_found.{name}") for name in FIELDS}).drop("_found"))
