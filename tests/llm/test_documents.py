"""The document operators against plain Python versions, over small rows with odd ones among them."""

import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from rows import SCHEMA, documents, frame

from ledgerflow.llm import decontaminate, language_id, language_model, mixing, personal_data, quality, sharding, simhash

ROWS = documents()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(spark):
    def fingerprint(text):
        w = words(lower(text))
        shingles = [" ".join(w[i:i + 3]) for i in range(max(len(w) - 2, 1))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in ROWS]
    group = list(range(len(ROWS)))
    for _ in ROWS:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    ids = {g: min((r[0] for r, h in zip(ROWS, group) if h == g and r[0] is not None), default=None) for g in group}
    got = simhash.near_duplicates(frame(spark)).select("row.doc_id", "fingerprint", "component_id").collect()
    assert Counter((r[0], r[1] % 2**64, r[2]) for r in got) == Counter((r[0], p, ids[g]) for r, p, g in zip(ROWS, prints, group))
    kept = simhash.keep_one(frame(spark))
    assert kept.columns == frame(spark).columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(ids.values())


@pytest.mark.parametrize("bits", [(), (0,), (3, 40), (0, 1, 2), (31, 32, 63), (0, 1, 2, 3)])
def test_links_cover_every_placing_of_the_bits(spark, bits):
    other = sum(1 << b for b in bits) ^ 0x123456789ABCDEF
    signed = np.array([0x123456789ABCDEF, other], dtype=np.uint64).view(np.int64).tolist()
    prints = spark.createDataFrame([(x,) for x in set(signed)], "fingerprint long")
    assert {tuple(r) for r in simhash.links(prints).collect()} == ({tuple(sorted(signed))} if 0 < len(bits) <= 3 else set())


def test_contamination_matches_a_scan_of_every_window(spark):
    long = ROWS[8][1].split()[:4] + [f"w{i}" for i in range(20)]
    items = [(1, " ".join(long)), (2, "Short, item!"), (2, "Short, item!"), (3, None), (4, "--"), (None, "nameless thing")]
    texts = [" ".join(long[2:18]), "x-SHORT (item) y", "shorter item", "a nameless thing", " ".join(long[:12]), "short item " * 3, "é" * 5, None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.row.doc_id: r for r in decontaminate.find_passages(docs, bench).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i]["items"]) for i in range(len(texts))] == [
        (16, 16, [1]), (4, 2, [2]), (2, 0, []), (3, 2, []), (12, 0, []), (6, 6, [2]), (1, 0, []), (0, 0, []), (0, 0, [])]
    assert [texts[1][a:b] for a, b in zip(found[1].starts, found[1].ends)] == ["SHORT (item"]


def test_large_benchmarks_are_scanned_in_parts(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two x three four", "en", "s")], SCHEMA)
    bench = spark.createDataFrame([(1, "one two"), (2, "three four"), (3, "two x")], "item_id long, text string")
    monkeypatch.setattr(decontaminate, "MAX_BYTES", 8)
    (row,) = decontaminate.find_passages(docs, bench).collect()
    assert (row.n_hit, row["items"]) == (5, [1, 2, 3])


def test_mix_meets_its_targets(spark):
    rows = mixing.taken_words(frame(spark)).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((r[0], len(words(r[1]))) for r in ROWS)
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    source = {r[0]: r[3] for r in ROWS}
    taken, target = Counter(), {}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = (r.target, r.source_size)
    assert all(abs(taken[s] - t) <= max(0.02 * size, 2) for s, (t, size) in target.items())
    assert math.isclose(sum(t for t, _ in target.values()), 1.5 * sum(s for _, s in target.values()))
    assert Counter(map(tuple, rows)) == Counter(map(tuple, mixing.taken_words(frame(spark).repartition(7)).collect()))
    mixed = mixing.mix_documents(frame(spark))
    assert mixed.columns == frame(spark).columns
    texts = mixed.select("doc_id", "text").collect()
    assert sum(len(words(r.text)) for r in texts) == sum(r.taken for r in rows)
    originals = {r[0]: Counter(words(r[1])) for r in ROWS}
    assert all(Counter(words(r.text)) <= originals[r.doc_id] for r in texts)


def test_targets_reshare_what_full_sources_cannot_take():
    # 300 words by weights 5, 2, 1: the first source is full at 20, then the second at 120; the third takes the rest.
    assert mixing.targets(np.array([10, 60, 130]), mixing.Mix()).tolist() == [20, 120, 160]


def test_every_shard_draws_its_sources():
    slots = np.array([50_000, 0, 20_003, 7])
    drawn = mixing.draw_counts(slots, 16, np.random.default_rng(0))
    lengths = drawn.sum(axis=1)
    assert drawn.sum(axis=0).tolist() == slots.tolist() and lengths.max() - lengths.min() <= 1
    assert len(set(drawn[:, 0])) > 1 and np.allclose(drawn[:, 0] / lengths, 50_000 / 70_010, atol=0.05)
    assert mixing.draw_counts(np.array([2, 1]), 8, np.random.default_rng(0)).sum(axis=0).tolist() == [2, 1]
    assert mixing.draw_counts(np.zeros(0, np.int64), 8, np.random.default_rng(0)).shape == (8, 0)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_is_one_to_one(size):
    index = np.arange(size)
    for key in (1, 2):
        assert sorted(mixing.permuted(index, np.full(size, size), np.full(size, key))) == index.tolist()


def test_shards_are_balanced_and_gapless(spark):
    prose = [(i, f"{r[1]} {i}", *r[2:]) for i, r in enumerate(documents(600)[:600])] + [(1000 + i, "same text again", "en", "a") for i in range(400)]
    rows = sharding.shard_documents(frame(spark, prose)).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += len(r.text.encode()) + 1
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 1000 and set(slots) == set(range(8))
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_share_a_shard(spark):
    shards = {}
    for r in sharding.shard_documents(frame(spark), shards=4).collect():
        shards.setdefault(r.text or "", set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_shards_hold_the_whole_documents(spark):
    placed = sharding.shard_documents(frame(spark))
    assert placed.columns == [*frame(spark).columns, "shard", "slot"]
    assert Counter(tuple(r)[:-2] for r in placed.collect()) == Counter(map(tuple, frame(spark).collect()))


def test_word_and_byte_probabilities(spark):
    docs = frame(spark)
    learn = F.col("doc_id") % 3 != 0
    counts = Counter()
    for r in ROWS:
        if r[0] is not None and r[0] % 3:
            counts.update([*words(lower(r[1])), None])
    total, below = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)

    def expected(text):
        tokens = [*words(lower(text)), None]
        return len(tokens), sum(counts[t] > 0 for t in tokens), total, round(sum(math.log10((counts[t] + 0.5) / below) for t in tokens), 4)

    got = language_model.score_texts(docs, learn, ["doc_id"]).collect()
    assert Counter((r.row.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == \
        Counter((r[0], *expected(r[1])) for r in ROWS)
    assert all(r.score < 0 for r in got)


def test_seldom_words_are_joined(spark, monkeypatch):
    plain = {(r.row.doc_id, r.n_known, round(r.base_score, 6)) for r in language_model.score_texts(frame(spark), F.lit(True), ["doc_id"]).collect()}
    monkeypatch.setattr(language_model, "COMMON", 50)
    assert {(r.row.doc_id, r.n_known, round(r.base_score, 6)) for r in language_model.score_texts(frame(spark), F.lit(True), ["doc_id"]).collect()} == plain


def test_byte_probabilities_add_up():
    grams = np.concatenate([keys.view(np.int64) for _, part in language_model.pieces([r[1] for r in ROWS[:60]])
                            for keys, _ in language_model.gathered(part)])
    trie = language_model.Trie.build(language_model.nodes(grams, np.ones(len(grams), int), range(language_model.ORDER + 1)))
    for context in (b"the a", b"\xff" * 5, b"zzzzz", "ción ".encode()[-5:]):
        every = np.arange(256) + (int.from_bytes(context, "big") << 8)
        assert math.isclose((10 ** trie.log10(every)).sum(), 1)


@pytest.mark.parametrize("limits", [{}, {"GRAMS": 50}, {"GRAMS": 50, "CHUNK": 100}])
def test_bytes_are_scored_by_every_context_learnt(spark, monkeypatch, limits):
    def grams(text):
        raw = b"\xff" * 5 + " ".join(words(lower(text))).encode() + b"\xff"
        return [raw[i:i + 6] for i in range(len(raw) - 5)]

    after = {}
    for r in ROWS[:120]:
        for gram in grams(r[1]) if r[0] % 3 else []:
            for k in range(6):
                after.setdefault(gram[k:5], Counter())[gram[5]] += 1

    def probability(gram):
        out, excluded = 1, set()
        for k in range(6):
            follow = {b: n for b, n in after.get(gram[k:5], {}).items() if b not in excluded}
            if follow:
                whole = sum(follow.values()) + len(follow)
                if gram[5] in follow:
                    return out * follow[gram[5]] / whole
                out *= len(follow) / whole
                excluded |= set(follow)
        return out / (256 - len(excluded))

    for name, value in limits.items():
        monkeypatch.setattr(language_model, name, value)
    got = language_model.score_texts(frame(spark, ROWS[:120]), F.col("doc_id") % 3 != 0, ["doc_id"]).collect()
    expected = {r[0]: sum(math.log10(probability(g)) for g in grams(r[1])) for r in ROWS[:120]}
    assert {r.row.doc_id: round(r.score, 6) for r in got} == {i: round(s, 6) for i, s in expected.items()}


def test_languages_of_held_out_texts(spark):
    docs = frame(spark, documents(400))
    identify = language_id.language_of(docs.where("doc_id % 8 < 4"))
    rows = docs.where("doc_id % 8 > 3 or doc_id >= 400").select("doc_id", "lang", "text", identify("text").alias("found")).collect()
    prose = [r for r in rows if r.doc_id < 400]
    assert sum(r.found.lang == r.lang for r in prose) >= 0.95 * len(prose)
    assert all(0 <= r.found.score <= 1 for r in rows)
    assert {r.found.lang for r in rows if not re.search(r"[^\W\d_]", r.text or "")} == {"und"}


def test_preferred_documents_score_higher(spark):
    rows = [(i, r[1].upper() + "!!" if i % 5 == 0 else r[1], r[2], r[3]) for i, r in enumerate(documents(300)[:300])]
    docs = frame(spark, [*rows, (900, None, None, None), (901, "", None, None)])
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 300, 2)] + [(0, 0), (None, 1), (7, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality.quality_score(docs, labels).alias("score")).collect()}
    assert all((scores[i] >= quality.CUT) == (i % 5 > 0) for i in range(1, 300, 2))
    assert all(0 <= s <= 1 for s in scores.values())
    assert {r[0] for r in docs.select(quality.quality_score(docs, labels.limit(0))).collect()} == {0.5}


def test_quality_is_learnt_from_every_label(spark):
    """One kind of bad text occurs in a single document among thousands; its copies are still told from good ones."""
    texts = [("all is well here", 1)] * 6000 + [("#### ####", 0)] * 600 + [("~~~~ ~~~~", 0)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(texts)], "doc_id long, quality int")
    rows = docs.select("doc_id", quality.features("text").alias("x")).join(labels, "doc_id")
    groups = quality.dealt(rows, 6000, 601).collect()
    assert sum(len(g.good) for g in groups) == 6000 and len({x for g in groups for x in g.bad}) == 2
    assert all(len(g.good) and len(g.bad) for g in groups)
    score = {r.text: r.score for r in docs.distinct().select("text", quality.quality_score(docs, labels).alias("score")).distinct().collect()}
    assert score["~~~~ ~~~~"] < quality.CUT <= score["all is well here"]


def test_every_good_document_is_compared_with_every_bad_one(spark, monkeypatch):
    """Scores are those of a fit on all pairs, however the documents are dealt into groups."""
    docs = frame(spark, documents(300)[:300])
    labels = spark.createDataFrame([(i, int(i * i % 11 > 3)) for i in range(300)], "doc_id long, quality int")
    together = [r[0] for r in docs.orderBy("doc_id").select(quality.quality_score(docs, labels)).collect()]
    monkeypatch.setattr(quality, "GROUP", 20)
    apart = [r[0] for r in docs.orderBy("doc_id").select(quality.quality_score(docs, labels)).collect()]
    assert max(together) - min(together) > 0.1
    assert apart == pytest.approx(together, abs=1e-5)


# Invented addresses and numbers.
PERSONAL = ["write to a.b@mail.example.org or c@d, é x@y.zz_q@r.ss", "at 10.0.0.255 not 10.0.0.256 nor 1.2.3.4.5.6.7.8",
            "card 4111 1111 1111 1111, 4111-1111-1111-1112", "call +49 (30) 1234-5678. or +1 2", "+" * 50 + "1" * 5000, "@" * 999, None, ""]


def test_personal_data_matches_the_plain_patterns(spark):
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def holds(kind, value):
        digits = re.sub(r"\D", "", value)
        return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else None,
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(PERSONAL)], SCHEMA)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"] for r in personal_data.find_spans(docs).collect()}
    assert got == {i: [(k, *m.span()) for k, p in forms.items() for m in re.finditer(p, t or "") if holds(k, m[0])] for i, t in enumerate(PERSONAL)}
    assert sum(map(len, got.values())) >= 7


def test_a_telling_word_is_found_and_removed(spark):
    filler = [(100 + i, r[1], None, None) for i, r in enumerate(ROWS[:60])]
    told = [(i, f"text{i} ask Zebulon at zed@example.org please the" + " and" * i, None, None) for i in range(4)]
    docs = spark.createDataFrame(told + [(50 + i, "please say the word" + " ask at" * (i > 2), None, None) for i in range(6)] + filler, SCHEMA)
    found = personal_data.find_spans(docs)
    clean = {r.doc_id: r.text for r in docs.join(found, "doc_id").select(
        "doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("text")).collect()}
    assert clean[1] == "[term]1 ask [term] at [email] please the and"
    assert clean[50] == "please say the word"


def test_short_names_are_found_and_distant_words_left(spark):
    # Invented names and address; one of them also stands far from the address.
    text = "Bob" + " the word" * 20 + " quixotic" + " the word" * 20 + " Bob at bob@example.org or Ann"
    docs = frame(spark, [*ROWS, (900, text, None, None), *((901 + i, "at the word or", None, None) for i in range(9))])
    (row,) = personal_data.find_spans(docs).where("doc_id = 900").collect()
    assert [text[s.start:s.end] for s in row.spans] == ["bob@example.org", "Bob", "Bob", "Ann"]


def test_a_name_beside_a_value_of_one_text_is_found(spark):
    # An invented name and address.
    docs = frame(spark, [*ROWS, (900, "the word ask Zebulon at zed@example.org", None, None)])
    (row,) = personal_data.find_spans(docs).where("doc_id = 900").collect()
    assert ("term", 13, 20) in [(s.kind, s.start, s.end) for s in row.spans]


def test_telling_words_are_marked_throughout_the_text(spark):
    # Invented names and addresses.
    texts = [r[1] for r in ROWS[:60]] + PERSONAL + [
        "Zebulon and the others wrote a letter to zed@example.org and then Quentin called zebulon again", "mail zed@example.org",
        "others wrote to ann@example.org, bob@example.org", "the letter of ann@example.org", "copy of 10.0.0.1 for Wilhelmina", "copy of 10.0.0.1 for Wilhelmina"]
    term, near = re.compile(r"[^\W\d_]+"), 35
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    held, has, places, n = {}, {}, {}, len(texts)
    for r in personal_data.find_spans(docs, personal_data.Disclosure(near=near)).collect():
        places[r.doc_id] = [s for s in r.spans]
        for s in r.spans:
            if s.kind != "term":
                held.setdefault((s.kind, texts[r.doc_id][s.start:s.end]), set()).add(r.doc_id)
    for i, t in enumerate(texts):
        for w in term.findall(t or ""):
            has.setdefault(w.lower(), set()).add(i)
    beside = {(i, m[0].lower()) for i, t in enumerate(texts) for m in term.finditer(t or "") for s in places[i] if s.kind != "term"
              if s.start - near <= m.start() < m.end() <= s.start or s.end <= m.start() < m.end() <= s.end + near}
    told = {(i, w) for v in held.values() for w, t in has.items() for i in v & t
            if any((j, w) in beside for j in v & t) and math.log(n * len(v & t) / (len(v) * len(t))) >= 0.9 * math.log(n / len(v)) - 1e-9}
    for i, t in enumerate(texts):
        values = [s for s in places[i] if s.kind != "term"]
        assert [(s.start, s.end) for s in places[i] if s.kind == "term"] == [
            m.span() for m in term.finditer(t or "") if (i, m[0].lower()) in told
            and not any(s.start <= m.start() and m.end() <= s.end for s in values)]
    assert (60 + len(PERSONAL), "zebulon") in told


@pytest.mark.parametrize("job", [
    lambda d, b, q: simhash.keep_one(d), lambda d, b, q: decontaminate.find_passages(d, b), lambda d, b, q: mixing.mix_documents(d),
    lambda d, b, q: mixing.taken_words(d), lambda d, b, q: sharding.shard_documents(d), lambda d, b, q: personal_data.find_spans(d),
    lambda d, b, q: language_model.score_texts(d, F.lit(True), ["doc_id"]), lambda d, b, q: d.where(quality.quality_score(d, q) > 0),
    lambda d, b, q: d.select(language_id.language_of(d)("text"))])
def test_empty_tables_give_empty_results(spark, job):
    docs = frame(spark, [])
    assert job(docs, spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")).count() == 0
