"""Alignment of two tokenizers' tokens over the same texts.

One tokenizer cuts a text into byte-level tokens (A), the other into SentencePiece pieces
(B). Both libraries say which stretch of the text a token covers. These spans are coarse: a
character of several bytes may be several tokens, which then share its span, and pieces for
single bytes have an empty one. There the tokens' own decoded bytes tell where each ends.
Wherever a token of A and one of B end at the same byte, the text is cut into groups, and
the tokens of a group are linked.

Texts are tokenized by chunks, at places where neither tokenizer ever joins characters, so
a chunk that comes again is looked up. How good a link is shows in the whole corpus: it is
the number of documents that hold the pair linked.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.memory import tidied
from tablewright.session import run_dir

#: Chunks that a worker remembers at most, about, and characters of text that it aligns at a time.
KNOWN_CHUNKS, SLAB_CHARS = 500_000, 1_000_000
#: Pairs whose counts every task can hold, at about 50 bytes each.
PAIRS_AT_HAND = 2_000_000
#: Unicode's white space, for character classes.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

ALIGNED = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string", "pairs": "array<long>", "times": "array<long>"}
_ID_AND_END = attrgetter("id", "end")


class Aligned(NamedTuple):
    """The aligned tokens of some chunks: for each chunk four counts, its groups as text, and its links.

    A link is one number, the A token's id before the B token's; those of a chunk are ``bytes``.
    """

    counts: np.ndarray
    groups: list[str]
    links: list[bytes]


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones stand for themselves."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def link_groups(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, chunk_ends: np.ndarray) -> Aligned:
    """Cut two token sequences where both end, and link the tokens between two cuts."""
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    in_a, in_b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    partners, first = np.bincount(in_b, minlength=len(cuts)), np.searchsorted(in_b, np.arange(len(cuts)))
    times = partners[in_a]
    of = np.repeat(np.arange(len(a)), times)
    links = a[of] << 32 | b[first[in_a[of]] + np.arange(len(of)) - np.repeat(np.cumsum(times) - times, times)]
    # Where each chunk ends in the tokens, the groups and the links.
    upto = [np.searchsorted(ends, chunk_ends, "right") for ends in (a_ends, b_ends, cuts)]
    upto.append(np.append(0, np.cumsum(times))[upto[0]])
    held, last = links.tobytes(), upto[3] * 8

    side = np.concatenate([in_a * 2, in_b * 2 + 1])
    order = np.argsort(side, kind="stable")
    side, written = side[order], np.empty(2 * len(order), object)
    written[::2] = [str(i) for i in np.concatenate([a, b])[order].tolist()]
    written[1::2] = np.array([",", "|", ";"], object)[np.minimum(np.diff(side, append=side[-1:]), 1) + (np.diff(side // 2, append=side[-1:] // 2) > 0)]
    written[2 * (upto[0] + upto[1]) - 1] = "\n"
    return Aligned(np.diff(np.stack(upto), axis=1, prepend=0).T, "".join(written.tolist()).split("\n")[:-1],
                   [held[i:j] for i, j in zip([0, *last], last.tolist())])


class TokenAligner:
    """Aligns texts, each with a space put before it, by a byte-level tokenizer and a piece model."""

    def __init__(self, definition: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        self.a_bytes = {i: bytes(map(letters.get, token)) for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.b.get_piece_size())
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in every]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        # Neither joins a character with a space or line break behind it, nor a letter with these marks;
        # only white space may be joined with more of it.
        if any(" " in p.lstrip(" ") or "\n" in p for p in pieces):
            raise ValueError("only models whose pieces hold no line break, and spaces at their beginning alone, can be read")
        marks = re.escape("".join(m for m in string.punctuation if not any(re.search(rf"[A-Za-z]{re.escape(m)}", p) for p in pieces)))
        self.chunks = re.compile(rf"[ \n]*+(?:[A-Za-z]++(?![^{marks} \n])|[^ \n]++(?:(?<=[{_BLANK}])[ \n]++[^ \n]*+)*+)|[ \n]+")
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(self.a.get_vocab_size())])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.known: dict[str, tuple | None] = {}  # None for a chunk that its tokens do not give back
        self.older: dict[str, tuple | None] = {}

    def align_chunks(self, chunks: list[str]) -> tuple[list[str], Aligned]:
        """Align chunks; those that the tokens do not give back are left out."""
        ours = self.a.encode_batch(chunks, add_special_tokens=False)
        # The model puts a space before any text. Chunks without one are kept from it by a line break.
        spaced = [c[0] == " " != c for c in chunks]
        theirs = self.b.encode([c[1:] if s else f"\n{c}" for c, s in zip(chunks, spaced)], return_type="proto", num_threads=1)
        kept, sizes, a, a_spans, b, b_spans = [], [], [], [], [], []
        for chunk, space, mine, other in zip(chunks, spaced, ours, theirs):
            whole, i, pieces = chunk.encode(), mine.ids, list(map(_ID_AND_END, other.pieces))
            pieces = pieces if space else pieces[2:]
            j = [k for k, _ in pieces]
            if b"".join([self.a_bytes[k] for k in i]) == whole == b"".join([self.b_bytes[k] for k in j]):
                kept.append(chunk)
                sizes.append((len(whole), len(i), len(j), len(whole) == len(chunk)))
                a += i
                b += j
                a_spans += [end for _, end in mine.offsets]
                b_spans += [end + 1 if space else end - 1 for _, end in pieces]
        size, n_a, n_b, plain = np.array(sizes, np.int64).reshape(-1, 4).T

        def ends(spans: list[int], tokens: np.ndarray, n: np.ndarray, length: np.ndarray) -> np.ndarray:
            # A span is exact where each character is a byte; elsewhere the decoded bytes tell.
            return np.where(np.repeat(plain > 0, n), np.repeat(np.cumsum(size) - size, n) + np.array(spans, np.int64), np.cumsum(length[tokens]))

        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return kept, link_groups(a, ends(a_spans, a, n_a, self.a_sizes), b, ends(b_spans, b, n_b, self.b_sizes), np.cumsum(size))

    def align(self, texts: pd.Series) -> Iterator[list[list[tuple] | None]]:
        """For some texts at a time the counts, groups and links of each one's chunks; None for texts without tokens."""
        start, size = 0, 0
        for k, text in enumerate(texts, 1):
            size += len(text or "")
            if size < SLAB_CHARS and k < len(texts):
                continue
            split = [self.chunks.findall(f" {t}") if t else None for t in texts.iloc[start:k]]
            if len(self.known) > KNOWN_CHUNKS // 2:  # chunks that come again soon stay, rare ones go
                self.known, self.older = {}, self.known
            known, new = self.known, set().union(*filter(None, split)) - self.known.keys()
            again = new & self.older.keys()
            known.update({c: self.older[c] for c in again})
            new = list(new - again)
            for at in range(0, len(new), 20_000):
                kept, aligned = self.align_chunks(new[at:at + 20_000])
                known.update(dict.fromkeys(new[at:at + 20_000]))
                known.update(zip(kept, zip(*aligned.counts.T.tolist(), aligned.groups, aligned.links)))
            said = [None if chunks is None else list(map(known.__getitem__, chunks)) for chunks in split]
            yield [None if held is None or None in held else held for held in said]
            start, size = k, 0


@lru_cache(maxsize=1)
def aligner_of(definition: str, model: bytes) -> TokenAligner:
    """A worker's aligner; its later tasks find the chunks that earlier ones met."""
    return TokenAligner(definition, model)


def align_tokens(docs: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """Align the tokens of every whole ``text`` of ``docs``.

    Adds ``n_a`` and ``n_b``, the tokens of each kind; ``n_groups``; ``n_links``, all pairs
    within groups; ``groups``, as ``a1,a2|b1;a3|b2,b3`` with ids in order; and the linked pairs:
    ``pairs``, each once, as the A token's id times 2 ** 32 plus the B token's, and ``times``, how
    often. Texts that are null, empty or not given back by the tokens have zeros and nothing.
    Input columns with these names are replaced, all others kept.
    """
    with open(tokenizer_path, encoding="utf-8") as definition, open(model_path, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))

    @F.pandas_udf(", ".join(f"{c} {t}" for c, t in ALIGNED.items()))
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        aligner = aligner_of(*files.value)
        for texts in tidied(batches):
            for said in aligner.align(texts):
                yield pd.DataFrame([_text_row(held) for held in said], columns=list(ALIGNED))

    return (docs.withColumn("_aligned", aligned("text"))
            .withColumns({c: F.col(f"_aligned.{c}") for c in ALIGNED}).drop("_aligned"))


def _text_row(held: list[tuple] | None) -> tuple:
    """A text's row from those of its chunks."""
    *counts, groups, links = zip(*held) if held else [()] * 6
    return *map(sum, counts), ";".join(groups), *np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)


def judge_links(aligned: DataFrame, pairs_at_hand: int = PAIRS_AT_HAND) -> DataFrame:
    """Replace ``pairs`` and ``times`` of aligned texts by how common their links are in all texts.

    A pair counts once for each row that holds it. ``count_sum`` adds these counts up over a
    row's links, and ``n_best`` is the number of links whose pair no other pair of its A token
    beats. Rows are written to the session's shared folder once, with the columns they have
    here. Up to ``pairs_at_hand`` different pairs are sent to every task; more are joined.
    """
    spark, folder = aligned.sparkSession, run_dir(aligned.sparkSession, "token-alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/aligned")
    rows = spark.read.parquet(f"{folder}/aligned")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))
    # A token of A has no more pairs than B has tokens.
    best = F.col("texts") == F.max("texts").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts.withColumn("best", best.cast("long")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    if pairs.count() <= pairs_at_hand:
        pairs = F.broadcast(pairs)
    held = rows.select("_row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    scores = (held.join(pairs, "pair").groupBy("_row")
              .agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum")))
    return (rows.drop("pairs", "times", "n_best", "count_sum").join(scores, "_row", "left").drop("_row")
            .withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")}))
