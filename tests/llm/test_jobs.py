"""The corpus jobs on a small data folder with odd rows, and on one whose tables are empty."""

import pytest

import corpus_pipeline
from tablewright.llm import queries

LONG = "the quick word and a comma, then more. " * 5_000
DOCS = [(1, "Plain words of one text, and some more of them.", "en", "a", 48), (2, None, None, None, None), (3, "", "en", "a", 0),
        (4, LONG, "en", "a", len(LONG)), (5, "Plain words of one text, and some more of them.", "en", "b", 48), (6, "1234 !?", "de", None, None)]
JOBS = {
    queries.piece_ids: ["doc_id", "n_tokens", "ids", "exact"],
    queries.near_duplicate_documents: ["doc_id", "class_id", "kept"],
    queries.document_shards: ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    queries.document_languages: ["doc_id", "held_out", "lang_pred", "score"],
    queries.benchmark_contamination: ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    queries.document_quality: ["doc_id", "held_out", "score", "predicted"],
    queries.document_toxicity: ["doc_id", "held_out", "score", "predicted"],
    queries.aligned_tokens: ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
    queries.personal_data: ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def folder(request, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp(request.param)
    tables = {
        "documents": spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, i % 2, 0) for i in range(1, 7)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("b1", "one text"), ("b2", None)], "item_id string, text string")}
    for name, table in tables.items():
        table.where("true" if request.param == "odd" else "false").write.parquet(f"{path}/{name}.parquet")
    return str(path), [d[0] for d in DOCS] if request.param == "odd" else []


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_one_row_for_each_document(spark, folder, job):
    path, ids = folder
    got = job(spark, path)
    assert got.columns == JOBS[job]
    assert sorted(r.doc_id for r in got.collect()) == ids


def test_pipeline_stages(spark, folder):
    path, ids = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    # Texts without letters go first, then the copy, then the text that holds a benchmark item.
    left = [[1, 4, 5], [1, 4, 5], [1, 4], [4], [4]] if ids else [[]] * 5
    for (name, stage), want in zip(corpus_pipeline.STAGES, left, strict=True):
        kept = stage(spark, docs, path)
        assert (sorted(r.doc_id for r in kept.collect()) == want) and (name == "encoding" or kept.columns == docs.columns), name
        docs = kept
