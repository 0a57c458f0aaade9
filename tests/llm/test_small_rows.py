"""The corpus operators against brute force, round trips and odd rows built here."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tablewright.llm import chat_format, decontamination, embedding_dedup, language_id, near_dedup, quality, sharding, toxicity, warc_archive
from tablewright.llm.memory import tidied
from tablewright.llm.sentencepiece_codec import PieceCodec, codec_of, decode_texts, encode_texts


def words(seed, n):
    r = random.Random(seed)
    return [r.choice("abcdefghij") + r.choice("aeiou") + str(r.randrange(400)) for _ in range(n)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_equal_the_librarys_and_decode(spark):
    path = tokenizer("piece_bpe_32k.model")
    r = random.Random(5)
    texts = ["", " ", "plain text", "two  spaces \n", "é漢字😀", "x" * 3000, " " * 700] + [
        "".join(r.choice(" \nabcdefghinrstoeé漢😀<|>01.,-=") for _ in range(r.randrange(900))) for _ in range(300)]
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), PieceCodec(open(path, "rb").read())
    assert [codec.encode(t) for t in texts] == library.encode(texts)
    # One path through a text without word breaks: ids are committed on the way.
    assert list(codec.search("▁" + "the" * 2000)) == library.encode("the" * 2000)
    rows = [(i, t, "extra") for i, t in enumerate([*texts, None, "a▁b"])]
    encoded = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path)
    back = {x.doc_id: x for x in decode_texts(encoded.drop("text"), path).collect()}
    assert all(back[i].text == t and back[i].exact for i, t in enumerate(texts))
    assert back[len(texts)].ids is None and not back[len(texts)].exact and back[len(texts) + 1].text == "a b"


def test_a_word_is_searched_once_whatever_marks_follow_it():
    codec = PieceCodec(open(tokenizer("piece_bpe_32k.model"), "rb").read())
    before = set(codec.known)
    codec.encode("unheardof, unheardof. unheardof; unheardof")
    assert set(codec.known) - before == {" unheardof", ",", ".", ";"} - before
    assert codec.decode(codec.encode("1." * 300_000)) == "1." * 300_000


def test_letter_sequences_are_counted_in_little_memory():
    text = " ".join(words(3, 200_000))
    language_id.ngram_counts("warm")
    tracemalloc.start()
    grams, counts = language_id.ngram_counts(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * len(text)
    held = "".join(c if c.isalpha() else " " for c in f" {text} ")
    starts = [(n, k) for n in (1, 2, 3) for k in range(len(held) - n + 1)]
    seen = Counter(held[k:k + n] for n, k in starts if held[k:k + n].strip() and (n < 3 or held[k + 1] != " "))
    assert sorted(counts.tolist()) == sorted(seen.values()) and len(grams) == len(seen)


def test_a_worker_forgets_what_other_tasks_kept():
    model = open(tokenizer("piece_bpe_32k.model"), "rb").read()
    codec = codec_of(model)
    assert list(tidied([1, 2], codec_of)) == [1, 2] and codec_of(model) is codec
    assert list(tidied([1, 2])) == [1, 2] and codec_of(model) is not codec


def test_signatures_estimate_weighted_jaccard():
    a = Counter({k: 1 + k % 7 for k in range(200)})
    b = Counter({k: 1 + k % 5 for k in range(60, 260)})
    exact = sum((a & b).values()) / sum((a | b).values())
    doc = np.array([0] * len(a) + [1] * len(b))
    element = near_dedup._mix(np.array([*a, *b], np.uint64))
    marks = near_dedup.signatures(doc, element, np.array([*a.values(), *b.values()]), 2, registers=4000)
    assert abs((marks[0] == marks[1]).mean() - exact) < 0.04


def test_near_duplicates_match_brute_force(spark):
    texts = {}
    for group in range(12):
        base = words(group, 120)
        for copy in range(4):
            changed = list(base)
            for k in range(copy * 2):
                changed[(k * 37 + copy) % 120] = f"new{group}{copy}{k}"
            texts[group * 10 + copy] = " ".join(changed)
    bags = {i: Counter(zip(*[t.split()[k:] for k in range(5)])) for i, t in texts.items()}
    root = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sum((bags[i] & bags[j]).values()) / sum((bags[i] | bags[j]).values()) >= 0.8:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if v == old else v for k, v in root.items()}
    odd = [(500, None), (501, ""), (502, "!!"), (503, "short one"), (504, "Short, one"), (504, "Short, one"), (None, "no id at all")]
    docs = spark.createDataFrame([*texts.items(), *odd], "doc_id long, text string").withColumn("words", F.lit("clash"))
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == {**root, 500: 500, 501: 501, 502: 502, 503: 503, 504: 503}
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted([*set(root.values()), 500, 501, 502, 503, -1])
    assert near_dedup.near_duplicates(docs.where("false")).count() == 0


def test_shards_are_balanced_and_stable(spark):
    rows = spark.range(3000).selectExpr("if(id < 1000, null, id) doc_id", "if(id < 1000, 7, id) size", "'x' shard")
    got = sharding.assign_shards(rows, 7).toPandas()
    assert len(got) == 3000 and got.groupby("shard").size().max() - got.groupby("shard").size().min() <= 1
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    before = sharding.assign_shards(rows.where("doc_id > 0"), 7, slack=0.5).toPandas().set_index("doc_id")["shard"]
    after = sharding.assign_shards(rows.where("doc_id > 0"), 8, slack=0.5).toPandas().set_index("doc_id")["shard"]
    assert (before != after.reindex(before.index)).mean() < 0.35
    assert sharding.assign_shards(rows.where("false"), 7).count() == 0


def test_many_shards_take_every_row(spark):
    got = sharding.assign_shards(spark.range(20000), 128).toPandas()
    sizes = got.groupby("shard").size()
    assert sorted(got["id"]) == list(range(20000)) and len(sizes) == 128 and sizes.max() - sizes.min() <= 1
    with pytest.raises(ValueError, match="no shard"):
        sharding.walk_ring({0: 10}, 2, 0.0, [0, 0])


def test_vector_links_match_brute_force(spark):
    r = np.random.default_rng(3)
    base = r.standard_normal((40, 16))
    vectors = np.concatenate([base, base[:20] + 0.04 * r.standard_normal((20, 16)), np.tile(base[:1], (30, 1)) + 0.01 * r.standard_normal((30, 16)), base[:3]])
    labels = [i % 40 % 2 if i < 60 else 0 for i in range(90)] + [0, 1, 0]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == labels) & ~np.eye(93, dtype=bool)
    root = embedding_dedup._local_groups(linked)
    odd = [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, [None] + [1.0] * 15, 0), (204, base[0].tolist(), None), (205, [], 0)]
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(vectors)] + odd
    got = {x.vec_id: x for x in embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [(got[i].n_links, got[i].component_id) for i in range(93)] == [(linked[i].sum(), root[i]) for i in range(93)]
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(200, 206))


def test_language_profiles(spark):
    rows = [(i, " ".join(random.Random(i).choices(vocabulary, k=80)), lang) for i in range(40)
            for lang, vocabulary in (("en", ["the", "and", "house", "with", "thing"]), ("de", ["der", "und", "haus", "mit", "zeug"]))]
    profiles = language_id.language_profiles(spark.createDataFrame([*rows, (0, None, "en"), (0, "x", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([("the thing with the house", "en"), ("und das haus", "de"), (None, "und"), ("", "und"), ("12 !", "und")], "text string, score string")
    for got, want in zip(language_id.identify_language(asked, profiles).collect(), asked.collect()):
        assert got.lang_pred == want.score and 0 <= got.score <= 1
    assert language_id.identify_language(asked, {}).where("lang_pred != 'und'").count() == 0


def test_archive_round_trip(spark, tmp_path):
    rows = [(3, "u3", "same é"), (1, "u1\r\nX: y", "same é"), (1, "u1\r\nX: y", "same é"), (2, None, None), (4, "u4", ""), (None, "u5", "same é"), (5, "u6", "own")]
    warc_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"), "2024-01-01T00:00:00Z")
    got = warc_archive.read_archive(spark, str(tmp_path / "a")).collect()
    assert Counter((r.page_id, bytes(r.payload).decode()) for r in got) == Counter((i, t or "") for i, _, t in rows)
    assert Counter((r.page_id, r.record_type, r.refers_to) for r in got) == Counter({
        (1, "response", None): 1, (1, "revisit", 1): 1, (3, "revisit", 1): 1, (None, "revisit", 1): 1,
        (2, "response", None): 1, (4, "revisit", 2): 1, (5, "response", None): 1})
    import base64
    for r in got:
        assert r.payload_digest == base64.b32encode(hashlib.sha1(r.payload).digest()).decode()
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        assert f"Content-Length: {len(block) - 4}".encode() in head.split(b"\r\n")
    with pytest.raises(Exception):
        warc_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"), "x")


@pytest.mark.parametrize("block_words", [30, 100_000])
def test_contamination_matches_brute_force(spark, block_words):
    items = [(i, " ".join(words(i, 25))) for i in range(6)] + [(7, "Short item"), (8, None), (9, "--")]
    texts = ["  ".join(words(90 + i, 30)) + ",\n" + items[i % 6][1].upper() [i * 7:] + " end" for i in range(12)] + ["a short ITEM. short item", None, "", "?!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontamination.mark_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words)
    for r in got.collect():
        w, hit, found = decontamination.words_of(texts[r.doc_id]), set(), set()
        for item, text in items:
            line = decontamination.words_of(text)
            for at in range(max(1, len(line) - 12) if line else 0):
                window = line[at:at + 13]
                for k in range(len(w)):
                    if w[k:k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        found.add(str(item))
        assert (r.n_words, r.n_hit, r.n_items) == (len(w), len(hit), len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert r.contaminated == (0 < len(w) <= 20 * len(hit))
        spans = [texts[r.doc_id][s.start:s.end] for s in r.hit_spans]
        assert sum(len(decontamination.words_of(s)) for s in spans) == len(hit)


def test_classifiers_on_held_out_rows(spark):
    def text(i, mark):
        return " ".join(words(i, 60)[:30] + [mark] + words(i, 60)[30:])
    rows = [(i, text(i, "slurword" if i % 4 == 0 else "kind"), None, float(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, label double")
    odd = spark.createDataFrame([(None, None), (None, "")], "n_chars long, text string")
    model = toxicity.fit_toxicity(frame.where("doc_id < 300"))
    assert toxicity.score_toxicity(frame.where("doc_id >= 300"), model).where("(score >= 0.5) != (label = 1)").count() == 0
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 0.5").count() == 2
    junk = frame.withColumn("text", F.when(F.col("label") == 0, F.col("text")).otherwise(F.replace("text", F.lit(" "), F.lit(" %% | "))))
    machine = quality.fit_quality(junk.where("doc_id < 300").withColumn("label", 1 - F.col("label")), iterations=40)
    assert quality.score_quality(junk.where("doc_id >= 300"), machine).where("(score < 0.5) != (label = 1)").count() <= 5
    assert quality.score_quality(odd, machine).where("score between 0 and 1").count() == 2


def test_chat_round_trip(spark, monkeypatch):
    path = tokenizer("byte_bpe_50k.json")
    # Made-up turns, some holding the template's own marks.
    chats = {1: [("user", "hi <|end|> <\\|x"), ("assistant", " é漢😀 <|turn|>assistant<|text|>no"), ("assistant", "")],
             2: [("system", ""), ("<|role|>", "a"), ("assistant", "ends with <"), ("assistant", "\\| begins")], 3: [("assistant", "x" * 500)] * 5}
    rows = [(c, k, role, text or None) for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    monkeypatch.setattr(chat_format, "PART_CHARS", 1000)
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), path)
    for r in chat_format.conversation_digests(formatted, path).collect():
        said = "".join(text for role, text in chats[r.conv_id] if role == "assistant")
        turns = "".join(f"{role}\n{text}\n" for role, text in chats[r.conv_id])
        assert (r.n_turns, r.loss_chars) == (len(chats[r.conv_id]), len(said))
        assert r.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest() and r.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
