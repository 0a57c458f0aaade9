"""Personal data in texts: fixed forms, and what else stands where they stand.

Addresses, numbers and cards that have a fixed form are found by rule. They are the seeds of
a bootstrap (after Riloff and Jones, "Learning Dictionaries for Information Extraction by
Multi-Level Bootstrapping", 1999): the words around a seed are a pattern, such as "call me
at _", and other strings stand in the same patterns. Patterns and strings make a graph. A
pattern is trusted as far as the strings in it are known, a string as far as its patterns
are trusted, and a few rounds of both find identifiers that no rule describes.

Every different string counts once in a pattern, so a text that is copied a thousand times
proves no more than one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir, run_dir

KINDS = ["email", "ip", "card", "phone"]
#: Different known strings that a pattern needs, the trust from which it finds others, and rounds.
LEAST_KNOWN, LEAST_TRUST, ROUNDS = 5, 0.8, 3
#: Characters on each side of a string that can belong to its pattern, or to an address.
REACH = 80

# A match cannot start inside a run of digits that its first digit could not start.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
#: Strings that may be identifiers: six digits or more, close together, or anything with an @.
_NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}+(?![0-9A-Za-z])")
_ADDRESS = re.compile(r"(?<=\S)@(?=\S)")

SPAN = "struct<kind: string, start: int, end: int>"
FOUND = (f"doc_id string, base array<{SPAN}>, "
         "mentions array<struct<start: int, end: int, value: string, kind: string, patterns: array<string>>>")


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # where the last address ended
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """The personal data of fixed form in a text, by kind and place.

    ``email``; ``ip``, four numbers of up to 255; ``card``, 13 to 19 digits that pass the Luhn
    check; ``phone``, a plus sign and 9 to 15 digits. Each kind is matched on its own, from the
    left; a match that fails its check is dropped and not tried in a shorter form.
    """
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-4:]) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := re.sub("[ -]", "", m.group())) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Strings that look like identifiers of some kind."""
    for m in _NUMBER.finditer(text):
        yield m.span()
    for m in _ADDRESS.finditer(text):
        left, right = re.search(r"[^\s@]*$", text[max(0, m.start() - REACH):m.start()]), re.match(r"[^\s@]*", text[m.end():m.end() + REACH])
        yield m.start() - len(left.group()), m.end() + len(right.group().rstrip(".,;:!?"))


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a string, and the words on both sides of it, as far as they are near."""
    before = re.sub("[0-9]", "0", text[max(0, start - REACH):start].lower()).split()[-2:]
    after = re.sub("[0-9]", "0", text[end:end + REACH].lower()).split()[:1]
    patterns = [f"{' '.join(before)} _"] if len(before) == 2 else []
    return patterns + [f"{before[-1]} _ {after[0]}"] if before and after else patterns


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for doc, text in zip(pdf["doc_id"], pdf["text"]):
            base, mentions = [], []
            if text and _HINT.search(text):
                base = base_spans(text)
                taken = {k for _, a, b in base for k in range(a, b)}
                others = [(None, a, b) for a, b in dict.fromkeys(_candidates(text)) if taken.isdisjoint(range(a, b))]
                mentions = [{"start": a, "end": b, "value": text[a:b], "kind": kind, "patterns": patterns}
                            for kind, a, b in base + others if (patterns := _patterns(text, a, b))]
            rows.append((doc, [dict(zip(("kind", "start", "end"), span)) for span in base], mentions))
        yield pd.DataFrame(rows, columns=["doc_id", "base", "mentions"])


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """``pattern, kind, trust``: the patterns that mostly hold identifiers of one kind.

    ``mentions`` has ``value, kind, pattern``; the kind is null for strings that no rule knows.
    """
    ensure_checkpoint_dir(mentions.sparkSession)
    edges = mentions.select("pattern", "value").distinct().checkpoint()
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("strings"))
    seeds = mentions.where("kind is not null").select("value", "kind", F.lit(1.0).alias("known")).distinct().checkpoint()
    known = seeds
    for _ in range(ROUNDS):
        # One string that nobody knows is always thought to be missing.
        trust = (edges.join(known, "value").groupBy("pattern", "kind")
                 .agg(F.sum("known").alias("sum"), F.count("*").alias("of_kind")).where(F.col("of_kind") >= LEAST_KNOWN)
                 .join(sizes, "pattern").select("pattern", "kind", (F.col("sum") / (F.col("strings") + 1)).alias("trust"))
                 .where(F.col("trust") >= LEAST_TRUST).checkpoint())
        # A string is as unknown as all its patterns together leave it.
        told = (edges.join(trust, "pattern").groupBy("value", "kind")
                .agg((1 - F.exp(F.sum(F.log(1 - F.least("trust", F.lit(0.99)))))).alias("known")))
        known = seeds.unionByName(told).groupBy("value", "kind").agg(F.max("known").alias("known")).checkpoint()
    return trust


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole ``text`` of ``docs``, by rule and by context.

    Returns for each row ``doc_id``; ``base``, the spans of fixed form (``kind, start, end`` in
    characters, the end exclusive); and ``spans``, these and those that trusted patterns add, by
    kind and place. Null and empty texts have none; repeated rows, and rows without a
    ``doc_id``, stay rows of their own. Other columns are not read; an empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "personal-data")
    # As text, an id survives pandas, which would read a column with nulls as floating point.
    (docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(_scan, FOUND)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    mentions = found.select("row", F.inline("mentions")).withColumn("pattern", F.explode("patterns")).drop("patterns")
    trusted = trusted_patterns(mentions).withColumnRenamed("kind", "of")
    best = (mentions.where("kind is null").join(trusted, "pattern").groupBy("row", "start", "end")
            .agg(F.max_by("of", F.struct("trust", "of")).alias("kind")))
    added = best.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    place = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(F.concat("base", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))), lambda s: F.struct(
        F.array_position(place, s["kind"]).alias("at"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.drop("mentions").join(added, "row", "left").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "base",
        F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
