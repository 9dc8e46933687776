"""The ready-made queries over a small folder: folds, digests, types and values against plain Python."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
from rows import documents, frame

import corpus_pipeline
from ledgerflow.llm import queries
from ledgerflow.llm.sharding import shard_documents

ROWS = [r for r in documents(160) if r[0] is not None and r[0] != 3] + [(500, "12 ½ ²", "en", "a"), (501, "mail ann@example.org now", "en", "a")]
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    frame(spark, ROWS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, ROWS[5][1]), (10, ROWS[5][1]), (2, "met nowhere")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert rows.keys() == {r[0] for r in ROWS}
    return rows


def test_held_out_folds_and_ranges(spark, folder):
    for query, parts, held_out in ((queries.document_language, 4, 2), (queries.text_likelihood, 5, 1), (queries.document_quality, 5, 0)):
        found = by_id(query(spark, folder))
        assert all(r.held_out == (fold(i, parts) == held_out) for i, r in found.items())
        if query is queries.document_language:
            assert found[500].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())
        if query is queries.document_quality:
            assert all(r.predicted == (r.score >= 0.3) for r in found.values())


def test_counts_of_likelihood(spark, folder):
    found = by_id(queries.text_likelihood(spark, folder))
    words = {r[0]: re.findall(WORD, (r[1] or "").lower()) for r in ROWS}
    learnt = Counter(w for i, ws in words.items() if fold(i, 5) != 1 for w in [*ws, None])
    assert all((r.n_tokens, r.n_known, r.train_tokens) == (len(words[i]) + 1, sum(w in learnt for w in words[i]) + 1, learnt.total()) for i, r in found.items())


def test_digests(spark, folder):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    contaminated = by_id(queries.benchmark_contamination(spark, folder))
    assert contaminated[ROWS[5][0]].items_sha256 == digest("1,10") and contaminated[501].items_sha256 == digest("")
    private = by_id(queries.personal_data(spark, folder))
    assert (private[501].n_email, private[501].base_sha256) == (1, digest("email:5:20")) and private[500].base_sha256 == digest("")


def test_fingerprints_sizes_and_kept(spark, folder):
    groups = by_id(queries.near_duplicate_groups(spark, folder))
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= i for i, r in groups.items())
    mixed, sizes = by_id(queries.source_mix(spark, folder)), {r[0]: len(re.findall(WORD, r[1] or "")) for r in ROWS}
    assert all(r["size"] == sizes[i] and r.taken <= 2 * sizes[i] for i, r in mixed.items())
    shards = by_id(queries.document_shards(spark, folder))
    text = {r[0]: (r[1] or "").encode() for r in ROWS}
    assert all((r["size"], r.text_crc32, r.law) == (len(text[i]) + 1, zlib.crc32(text[i]), "bytes") for i, r in shards.items())
    similar = by_id(queries.similar_text_groups(spark, folder))
    assert all(r.kept == (r.component_id == i) for i, r in similar.items())


def test_pipeline_keeps_columns_and_gapless_slots(spark, folder):
    rows = corpus_pipeline.run(spark, folder)
    assert rows.columns == [*frame(spark, ROWS).columns, "shard", "slot"]
    slots = {}
    for r in rows.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert slots and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_any_column_names_survive(spark):
    docs = frame(spark, ROWS[:20]).selectExpr("*", "1 AS shard", "2 AS slot", "3 AS _hash", "4 AS _part", "5 AS _own", "6 AS `a.b`")
    for stage in (shard_documents, corpus_pipeline.keep_one, corpus_pipeline.mix_documents):
        out = stage(docs)
        assert set(out.columns) == set(docs.columns)
        assert {(r["_hash"], r["_part"], r["_own"], r["a.b"]) for r in out.collect()} == {(3, 4, 5, 6)}
