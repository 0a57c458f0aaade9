"""Chat conversations as training sequences with a loss mask.

A conversation is rendered whole, encoded once with character offsets, and the mask comes
from cutting the sorted spans of the assistant's texts out of the sorted token offsets by
binary search. The template's marks are tokens of their own, so no token reaches over the
edge of a text, and a text that holds such marks is escaped and can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: A longer conversation continues in another part, cut between turns.
PART_CHARS = 1_000_000

PARTS = "conv_id string, part int, n_turns int, formatted string, ids array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """Every control string begins with ``<|``; a backslash between the two tells a text's own apart."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def load_tokenizer(definition: str) -> Tokenizer:
    """A byte-level tokenizer from its JSON, with the template's marks added to its vocabulary."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # offsets then cover every character
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the spans; both lists are in text order."""
    mask = np.zeros(len(offsets), bool)
    if spans:
        starts = np.array([a for a, _ in offsets])
        for a, b in np.searchsorted(starts, np.array(spans)):
            mask[a:b] = True
    return mask


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Turn ``turns (conv_id, turn, role, text)`` into token ids with a loss mask.

    One row for each conversation, or more for one of over a million characters: ``conv_id``,
    ``part``, ``n_turns``, ``formatted``, ``ids`` and ``loss`` (true for tokens of the assistant's
    texts). Turns come in the order of ``turn``, null first, then of role and text; repeated rows
    are turns of their own. A null role or text is empty. Rows without a ``conv_id`` form one
    conversation. Further columns are left out, and an empty table gives no rows.

    The parts of a conversation stay in order and in one partition. A task holds a few parts at
    a time, however long a conversation is.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = turns.sparkSession.sparkContext.broadcast(file.read())

    def encode(parts: list[tuple], tokenizer: Tokenizer) -> pd.DataFrame:
        drawn = [render(texts) for _, _, texts in parts]
        encoded = tokenizer.encode_batch([text for text, _ in drawn], add_special_tokens=False)
        return pd.DataFrame({
            "conv_id": [conv for conv, _, _ in parts], "part": [part for _, part, _ in parts],
            "n_turns": [len(texts) for _, _, texts in parts], "formatted": [text for text, _ in drawn],
            "ids": [e.ids for e in encoded], "loss": [loss_mask(e.offsets, spans) for e, (_, spans) in zip(encoded, drawn)]})

    def form(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(definition.value)
        ready, size, chars, part, now = [], 0, 0, 0, object()
        for pdf in batches:
            for conv, role, text in zip(pdf["conv_id"], pdf["role"], pdf["text"]):
                if conv != now or chars >= PART_CHARS:
                    if size >= PART_CHARS:
                        yield encode(ready, tokenizer)
                        ready, size = [], 0
                    part = part + 1 if conv == now else 0
                    ready.append((conv, part, []))
                    now, chars = conv, 0
                ready[-1][2].append((role or "", text or ""))
                chars += len(text or "") + 1
                size += len(text or "") + 1
        if ready:
            yield encode(ready, tokenizer)

    # As text, an id survives pandas, which would read a column with nulls as floating point.
    ordered = (turns.select(F.col("conv_id").cast("string"), "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInPandas(form, PARTS).withColumn("conv_id", F.col("conv_id").cast("long"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    found = re.findall(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", formatted, re.DOTALL)
    return [(unescape(role), unescape(text)) for role, text in found]


def read_loss(ids: np.ndarray, loss: np.ndarray, tokenizer: Tokenizer) -> list[str]:
    """The texts under the mask: each run of masked tokens, decoded and unescaped."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.asarray(loss, np.int8), [0]])))
    runs = [ids[a:b].tolist() for a, b in zip(edges[::2], edges[1::2])]
    return [unescape(text) for text in tokenizer.decode_batch(runs, skip_special_tokens=False)] if runs else []


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Read ``format_conversations``' output back from its token ids; one row for each conversation.

    ``n_turns`` and ``turns_sha256`` (role, line break, text, line break of every turn) come from
    the decoded ids, ``loss_chars`` and ``loss_sha256`` from those under the mask, and
    ``formatted_chars`` is the length of the formatted text. Pass the output as it came: the parts
    of a conversation must still follow each other.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = formatted.sparkSession.sparkContext.broadcast(file.read())

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, rows = load_tokenizer(definition.value), []
        for pdf in batches:
            whole = tokenizer.decode_batch([ids.tolist() for ids in pdf["ids"]], skip_special_tokens=False)
            for conv, part, ids, loss, text in zip(pdf["conv_id"], pdf["part"], pdf["ids"], pdf["loss"], whole):
                if part == 0:
                    if len(rows) > 1000:  # all but the last are complete
                        yield _digest_rows(rows)
                        rows = []
                    rows.append([conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                row = rows[-1]
                for role, said in read_turns(text):
                    row[1] += 1
                    row[2].update(f"{role}\n{said}\n".encode())
                for said in read_loss(ids, loss, tokenizer):
                    row[3] += len(said)
                    row[4].update(said.encode())
                row[5] += len(text)
        yield _digest_rows(rows)

    kind = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return (formatted.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(read, kind)
            .withColumn("conv_id", F.col("conv_id").cast("long")))


def _digest_rows(rows: list[list]) -> pd.DataFrame:
    return pd.DataFrame([(conv, n, turns.hexdigest(), chars, loss.hexdigest(), length) for conv, n, turns, chars, loss, length in rows],
                        columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
