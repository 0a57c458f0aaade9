"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search walks over the text once. For every position it keeps the one piece that ends
the best segmentation of the text so far, as a backpointer. A piece has a longest length,
so only the last few positions can still be extended; as soon as their paths all run
through one boundary, the ids before it are final, are handed out, and are forgotten.
Words are searched on their own, and the ids of short ones are remembered, so these commits
matter for long runs without a space. Texts are taken in stretches; of a whole text only its
ids are held, as 32-bit numbers.

The models read here were made by byte-pair merging, where the best segmentation is the one
that the merges arrive at. Exactly one piece at each position satisfies that: the one that
would not have merged differently with the piece before it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from string import punctuation

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.caching import Remembered
from tablewright.llm.memory import bound_batches, kept_for_next_task, tidied

SPACE = "▁"
#: Characters after which a search looks for a common boundary.
COMMIT_EVERY = 256
#: Characters that are split into words at a time, and after which a task hands its rows out.
STRETCH = 500_000
_PROBE = " Ab  c\nﬁ é\U0001f600 the end."


class PieceCodec:
    """Encodes and decodes texts with the pieces of a byte-pair model file's content."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.pieces = [library.id_to_piece(i) for i in every]
        self.scores = [library.get_score(i) for i in every]
        special = {i for i in every if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        of_byte = {int(self.pieces[i][3:5], 16): i for i in every if library.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special and not library.is_byte(i)}
        self.byte_ids = [of_byte.get(b, library.unk_id()) for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.raw = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for b, i in of_byte.items():
            self.raw[i] = bytes([b])
        self.lengths = list(map(len, self.pieces))
        # No piece has a space after another character or a line break, so words are independent.
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            self.words, self.gap = re.compile(r"(?s).+"), re.compile(r"(?!)")
        else:
            self.gap = re.compile(f"(?<=[^ {SPACE}]) ")
            self.words = re.compile(f"[ {SPACE}]*[^ {SPACE}\n]+|[ {SPACE}]+|\n")
            # If no piece has a mark behind a letter either, a word and the marks behind it are searched apart.
            mark, letter = f"[{re.escape(punctuation)}]", "[A-Za-zÀ-ɏ]"
            if not any(re.search(letter + mark, p) for p in self.ids):
                other = f"[^ {SPACE}\n{mark[1:]}"
                self.words = re.compile(f"[ {SPACE}]*{mark}*(?:{other}+|(?<!{letter}){mark})++|[ {SPACE}]*{mark}+|[ {SPACE}]+|\n")
        self.endings = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.endings.add_word(piece, (i, len(piece)))
        self.endings.make_automaton()
        self.halves = Remembered(lambda piece: self._merged(piece, parts_left=2))
        self.follows = Remembered(self._follows)
        self.known = Remembered(self._packed, limit=300_000)
        if self.encode(_PROBE) != library.encode(_PROBE):
            raise ValueError("only byte-pair models that leave characters as they are can be read")

    def _merged(self, text: str, parts_left: int = 1) -> list[str]:
        """Plain byte-pair merging of a short text: join the best-scored neighbours, the first of equals."""
        parts = list(text)
        while len(parts) > parts_left:
            pairs = [(-self.scores[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not pairs:
                break
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _alone(self, char: str) -> int:
        """The id of a character that no longer piece covers; below zero if it is no piece itself."""
        return self.ids.get(char, ~ord(char))

    def _length(self, piece: int) -> int:
        return self.lengths[piece] if piece >= 0 else 1

    def _packed(self, word: str) -> bytes:
        """The ids of a word, as 32-bit numbers one after the other."""
        return array("i", self.search(word.replace(" ", SPACE))).tobytes()

    def _follows(self, pair: int) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        It looks back through the merges that made the two, the latest first. At each moment
        the two symbols at the seam must not have had a better merge than the one that came next.
        """
        before, piece = divmod(pair, len(self.pieces))
        left, right = self.pieces[before] if before >= 0 else chr(~before), self.pieces[piece]
        if SPACE * 2 in left + right:  # runs of spaces have equal scores, so their order is played through
            return self._merged(left + right) == [left, right]
        ids, scores = self.ids, self.scores
        came_next, next_was_right = float("-inf"), False
        while True:
            seam = ids.get(left + right)
            if seam is not None and (scores[seam] > came_next or next_was_right and scores[seam] == came_next):
                return False
            if len(left) == len(right) == 1:
                return True
            next_was_right = len(left) == 1 or len(right) > 1 and scores[ids[right]] <= scores[ids[left]]
            if next_was_right:
                came_next, right = scores[ids[right]], self.halves[right][0]
            else:
                came_next, left = scores[ids[left]], self.halves[left][1]

    def search(self, text: str) -> Iterator[int]:
        """The ids of a text whose spaces are marked, handed out as they become final."""
        return chain.from_iterable(self._final_paths(text))

    def _final_paths(self, text: str) -> Iterator[list[int]]:
        follows, longest, vocabulary = self.follows, self.longest, len(self.pieces)
        last = [None]  # last[k]: the id of the piece that ends at position done + k
        done = settled = 0
        commit = COMMIT_EVERY
        for end, (piece, length) in self.endings.iter(text):  # at each position the longest piece comes first
            if end < settled:
                continue
            while settled < end:  # characters that are no piece stand alone
                last.append(self._alone(text[settled]))
                settled += 1
            before = last[end + 1 - done - length]
            if before is not None and not follows[before * vocabulary + piece]:  # one number is a cheap key
                continue
            last.append(piece)
            settled += 1
            if settled >= commit:
                here = settled - done
                alive = set(range(here - longest + 1, here + 1))
                while len(alive) > 1:  # step back from the furthest position until all meet
                    k = max(alive)
                    alive.remove(k)
                    alive.add(k - self._length(last[k]))
                meet = alive.pop()
                yield self._path(last, meet)
                last, done = last[meet:], done + meet
                commit = done + COMMIT_EVERY
        last += map(self._alone, text[settled:])
        yield self._path(last, len(last) - 1)

    def _path(self, last: list[int], end: int) -> list[int]:
        path, lengths = [], self.lengths
        while end > 0:
            piece = last[end]
            if piece >= 0:
                path.append(piece)
                end -= lengths[piece]
            else:
                path += [self.byte_ids[b] for b in reversed(chr(~piece).encode())]
                end -= 1
        return path[::-1]

    def stretches(self, text: str) -> Iterator[tuple[np.ndarray, bool]]:
        """The ids of a text, for a stretch of it at a time, and whether they decode to the stretch."""
        at, marked = 0, f" {text}" if text else ""
        while at < len(marked):
            gap = self.gap.search(marked, at + STRETCH)
            part = marked[at:gap.start() if gap else None]
            words = self.words.findall(part)
            # Words come again and again; only very long ones are not worth remembering.
            ids = np.frombuffer(b"".join([self.known[w] if len(w) < COMMIT_EVERY else self._packed(w) for w in words]), np.int32)
            yield ids, b"".join(map(self.raw.__getitem__, ids.tolist())) == part.encode()
            at += len(part)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(ids.tolist() for ids, _ in self.stretches(text)))

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


@kept_for_next_task
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model file's content; a worker's later tasks find the words that earlier ones met."""
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, the pieces of each whole ``text``, and ``exact``, whether they decode to it.

    A null text has null ids and is not exact, an empty one has no ids. The one character
    that does not survive is U+2581, the model's own sign for a space: it comes back as a
    space. The model file is read once, here, and sent to the tasks.
    """
    bound_batches(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("ids array<int>, exact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_of(model.value)
        for texts in tidied(batches, codec_of):
            rows, size = [], 0
            for k, text in enumerate(texts, 1):
                ids, exact = zip((np.zeros(0, np.int32), True), *codec.stretches(text or ""))
                rows.append((None, False) if text is None else (np.concatenate(ids), all(exact)))
                size += len(text or "")
                if size >= STRETCH or k == len(texts):
                    yield pd.DataFrame({"ids": pd.Series([i for i, _ in rows], dtype=object), "exact": [e for _, e in rows]})
                    rows, size = [], 0

    return (docs.withColumn("_encoded", encode("text"))
            .withColumns({"ids": F.col("_encoded.ids"), "exact": F.col("_encoded.exact")}).drop("_encoded"))


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``text``, decoded from each row's ``ids``; null ids give a null text."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = codec_of(model.value)
        for rows in batches:
            yield pd.Series([None if ids is None else codec.decode(ids) for ids in rows], dtype=object)

    return encoded.withColumn("text", decode("ids"))
