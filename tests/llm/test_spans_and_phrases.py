"""Token alignment, personal data and collocations against brute force on rows built here."""

import os
import random
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablewright.llm import collocations, personal_data, token_alignment

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def aligned_whole(texts):
    """Rows of the alignment from whole texts, each tokenized in one go."""
    ours, theirs = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    ours.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    docs, out = Counter(), []
    for text in texts:
        whole = f" {text}".encode() if text else b""
        a, b = ours.encode(f" {text}", add_special_tokens=False).ids if text else [], theirs.encode(text or "")
        a_raw = [bytes(letters[c] for c in ours.id_to_token(i)) for i in a]
        b_raw = [bytes([int(theirs.id_to_piece(i)[3:5], 16)]) if theirs.is_byte(i) else theirs.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_raw) != whole or b"".join(b_raw) != whole:
            out.append(None)
            continue
        a_ends, b_ends = list(accumulate(map(len, a_raw))), list(accumulate(map(len, b_raw)))
        cuts = sorted(set(a_ends) & set(b_ends))
        groups = [([], []) for _ in cuts]
        for side, ids, ends in ((0, a, a_ends), (1, b, b_ends)):
            for i, end in zip(ids, ends):
                groups[bisect_left(cuts, end)][side].append(i)
        links = [(x, y) for left, right in groups for x in left for y in right]
        docs.update(set(links))
        out.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else (
        row[0], row[1], len(row[2]), len(row[3]), sum(docs[p] == best[p[0]] for p in row[3]), sum(docs[p] for p in row[3]),
        ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in row[2])) for row in out]


@pytest.mark.parametrize("pairs_at_hand", [5, 100_000])
def test_alignment_matches_whole_texts(spark, pairs_at_hand):
    r = random.Random(2)
    signs = " \n\t\r\x1c　abcdefghinrstoeé漢😀<|>01.,-='\"²▁"
    texts = ["it's <|endoftext|> here", "é漢 a\n😀ñ", None, "", " ", "  two  spaces \n\n x ", "a▁b", "end;\r\n next", "again", "again"]
    texts += ["".join(r.choice(signs) for _ in range(r.randrange(300))) for _ in range(150)]
    texts += [" ".join(r.choice(["the", "it's", "thing.", "end,", "über", "1st"]) for _ in range(r.randrange(80))) for _ in range(60)]
    texts.append("long words " * 20_000)
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    got = {x.doc_id: (x.n_a, x.n_b, x.n_groups, x.n_links, x.n_best, x.count_sum, x.groups)
           for x in token_alignment.judge_links(token_alignment.align_tokens(docs, BYTES, PIECES), pairs_at_hand).collect()}
    for i, row in enumerate(aligned_whole(texts)):
        assert got[i] == row, texts[i][:80]
    assert token_alignment.judge_links(token_alignment.align_tokens(docs.where("false"), BYTES, PIECES)).count() == 0


def fixed_forms(text):
    """The rules for personal data of fixed form, written as plain patterns."""
    def luhn(digits):
        values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(v - 9 * (v > 9) for v in values) % 10 == 0
    yield from (("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text))
    yield from (("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if all(int(part) <= 255 for part in m.group().split(".")))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m.group())
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    yield from (("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                if 9 <= len(re.sub("[^0-9]", "", m.group())) <= 15)


def test_fixed_forms_match_plain_patterns():
    r = random.Random(4)
    parts = ["a", "@", "b.c", ".", "1", "0", "25", "255", "256", " ", "-", "+", "(", ")", "4111 1111 1111 1111", "00", "é", "1.2.3.4", "%", "x@y.z"]
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randrange(24)))
        assert personal_data.base_spans(text) == list(fixed_forms(text)), text
    for part in ("1", "a", "@", "1.", "+1", "a@", "1 "):  # no pattern may take quadratic time
        assert {kind for kind, *_ in personal_data.base_spans(part * 300_000)} <= {"ip"}


def test_contexts_find_unseen_identifiers(spark):
    # Made-up telephone numbers: those with a country code teach the words that stand before one.
    said = [(i, f"{('hello', 'so', 'well')[i % 3]} please call me at +1 (555) {i:03d}-1234 now") for i in range(30)]
    odd = [(100, "just call me at 555-0199 now"), (101, None), (102, ""), (None, "call me at 555-0198 now"), (103, "order 123456789 of today"), (103, "order 123456789 of today")]
    docs = spark.createDataFrame([(*row, "old") for row in said + odd], "doc_id long, text string, spans string")
    got = personal_data.find_personal_data(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in said + odd)
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in got}
    assert spans[100] == [("phone", 16, 24)] and spans[None] == [("phone", 11, 19)]
    assert spans[101] == spans[102] == spans[103] == [] and all(spans[i] == [tuple(s) for s in r.base] for i, r in ((r.doc_id, r) for r in got) if i in range(30))
    assert personal_data.find_personal_data(docs.where("false")).count() == 0


def counted_collocations(rows, least, top):
    """What ``mine_collocations`` returns, by counting every phrase of every text."""
    counts, size = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= n[p[i:i + k]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * n[p] * size[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, size[lang], -score


@pytest.mark.parametrize(("stretch", "group"), [(4_000_000, 20_000), (50, 20)])
def test_collocations_match_counting(spark, monkeypatch, stretch, group):
    r = random.Random(1)
    rows = [(r.choice(["en", "de", None]), "".join(r.choice(["a", "B", "c", "dé", "e\x01", "a", "a"]) + r.choice([" "] * 6 + ["  ", ". ", "\n", "\t"])
                                                   for _ in range(r.randrange(200)))) for _ in range(120)]
    rows += [(None, None), ("en", ""), ("en", " .,"), rows[0], ("de", "a B " * 3000)]
    monkeypatch.setattr(collocations, "STRETCH", stretch)
    docs = spark.createDataFrame([(*row, "old") for row in rows], "lang string, text string, phrase string")
    got = collocations.mine_collocations(docs, least=15, top=40, group_suffixes=group)
    assert sorted(map(tuple, got.collect())) == sorted(counted_collocations(rows, 15, 40))
    assert collocations.mine_collocations(docs.where("false")).count() == 0


def test_phrases_of_a_common_beginning_are_counted_without_a_join(spark):
    rows = [("en", "of", "the", w, "", "", 2) for w in "abcdefgh" * 10] + [("en", "of", "", "", "", "", 5)]
    counts = collocations.phrase_counts(spark.createDataFrame(rows, collocations.SUFFIX), least=3, group_suffixes=7)
    assert "Join" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert {r.phrase: r.a for r in counts.collect()} == {"of": 165, "of the": 160, **{f"of the {w}": 20 for w in "abcdefgh"}}
