"""Every text operator against a brute-force version, an exact round trip or held-out accuracy.

All rows are made up for the tests, odd ones included: nulls, empty and very long texts, repeated rows.
"""

import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from hourcast.llm import bpe, components, decontamination, language_model, line_dedup, nearest, quality, simhash, toxicity
from hourcast.sources import storage

SCHEMA = "doc_id long, text string, score string, n_lines string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def made_up_words(rng, n):
    return " ".join(rng.choice(["ta", "ro", "mi", "Su", "né"]) + rng.choice(["lo", "ki", "va", "pe"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    shared = [made_up_words(rng, 6) for _ in range(4)]
    rows = []
    for i in range(60):
        lines = [made_up_words(rng, rng.randrange(12)) for _ in range(rng.randrange(6))] + rng.sample(shared, rng.randrange(3))
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    rows += [(60, rows[3][1]), (61, rows[3][1] + " more"), (62, None), (63, ""), (64, " \t\n"), (65, made_up_words(rng, 30_000)), (3, rows[3][1])]
    return rows + [(None, shared[0]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("limit", [1, 1 << 27])
def test_line_dedup_matches_direct_counts(docs, rows, limit, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 2)  # several shards, and with the low limit several passes
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20 and doc is not None:
                holders[key(line)].add(doc)
    expected = Counter()
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        expected[doc, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    out = line_dedup.drop_repeated_lines(docs, broadcast_bytes=limit)
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in out.collect()) == expected
    assert out.columns == ["doc_id", "text", "score", "n_lines", "n_dropped"]
    assert any(k[2] for k in expected)


def test_perfect_hash_gives_every_key_its_own_position():
    hashes = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.int64).view(np.uint64)
    index = line_dedup.PerfectHash.build(hashes)
    assert sorted(line_dedup.PerfectHash.unpack(index.pack()).positions(hashes)) == list(range(5000))


def direct_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = [direct_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], p, first[g]) for r, p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == expected
    kept = [r.doc_id for r in simhash.keep_one_of_each(docs).collect()]
    assert sorted(x for x in kept if x is not None) == sorted({x for x in first.values() if x is not None})


def test_covering_masks_miss_no_close_pair_and_long_runs_stay_connected():
    masks, rng = simhash.covering_masks(4), np.random.default_rng(2)
    for _ in range(3000):
        changed = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(int(m) & changed == 0 for m in masks)
    base = np.uint64(rng.integers(2**63))
    run = np.unique(base ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)))
    a, b = simhash.links_in_buckets(np.zeros(len(run), np.int64), run, 4)
    assert len(run) > simhash.SHORT_RUN and len(set(a) | set(b)) == len(run) and len(a) == len(run) - 1


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_nearest_matches_all_cosines(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 24)) + 3 * rng.normal(size=(8, 24))[np.arange(400) % 8]
    x[7] = x[107]  # a tie
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (950, [0.0] * 24), (1000, [math.nan] * 24), (1050, [1.0]), (None, [1.0] * 24)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {(r.query_id, r["rank"]): r for r in nearest.nearest(vectors, vectors.where("vec_id % 50 = 0"), block_rows=3).collect()}
    assert len(found) == 8 * 5
    for q in range(0, 400, 50):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -9
        for k, i in enumerate(np.lexsort((np.arange(400), -scores))[:5]):
            assert found[q, k + 1].vec_id == i and abs(found[q, k + 1].score - unit[q] @ unit[i]) < 1e-9


def test_repeated_vectors_take_one_place_and_each_length_is_searched(spark):
    rng = np.random.default_rng(6)
    sets = {0: rng.normal(size=(60, 16)), 1000: rng.normal(size=(40, 8))}
    data = [(first + i, v.tolist()) for first, x in sets.items() for i, v in enumerate(x)]
    vectors = spark.createDataFrame(data * 3, "vec_id long, embedding array<double>").coalesce(1)
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest.nearest(vectors, vectors.where("vec_id % 20 = 0")).collect()}
    expected = {}
    for first, x in sets.items():
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        for q in range(0, len(x), 20):
            best = [i for i in np.argsort(-(unit @ unit[q])) if i != q][:5]
            expected |= {(first + q, k + 1): first + i for k, i in enumerate(best)}
    assert found == expected


def test_encoding_matches_tiktoken_and_decodes(docs, rows):
    tokens = bpe.read_ranks(bpe.default_vocabulary())
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    extra = docs.sparkSession.createDataFrame([(70, "a ▁▁ 日本\r\n\n  x's <|endoftext|>\x00", "", ""), (71, "½ ²3 ٣ ß", "", "")], SCHEMA)
    for r in bpe.decode_ids(bpe.encode_texts(docs.unionByName(extra))).collect():
        assert r.ids == known.encode_ordinary(r.text or "") and r.decoded == (r.text or "").encode()


def test_language_model_base_matches_direct_counts_and_probabilities_add_up(docs, rows):
    tokens = lambda text: (text or "").encode().lower().split() + [b"\n"]
    learned = [r for r in rows if language_model.in_learning_part(r[0], 7, 2)]
    counts = Counter(w for _, t in learned for w in tokens(t))
    n = counts.total()
    base = Counter((d, round(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in tokens(t)), 5)) for d, t in rows)
    found = language_model.score_texts(docs, 7, 2).collect()
    assert Counter((r.doc_id, round(r.base_score, 5)) for r in found) == base
    assert {r.train_tokens for r in found} == {n} and all(r.score < 0 for r in found)
    assert all(r.held_out == (r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in found)
    mixture = language_model.Mixture.learn(10, 2, [(2, 8, 8, 5), (2, -1, 16, 5)])
    word, pair = np.array([7, 3, 0]), np.array([2, 1, 0])  # both known words and the unknown one, after a word seen three times
    assert abs(mixture.probability(np.full(3, 3), pair, word).sum() - 1) < 1e-9


@pytest.mark.parametrize("every", [1, 3])
def test_language_model_scores_match_direct_pair_counts(docs, rows, every, monkeypatch):
    frequent = language_model._frequent_words
    monkeypatch.setattr(language_model, "_frequent_words", lambda blocks: frequent(blocks)[::every])  # short keys for all pairs or some
    tokens = lambda text: [b"\n", *(text or "").encode().lower().split(), b"\n"]
    learned = [tokens(t) for d, t in rows if language_model.in_learning_part(d, 7, 2)]
    words, pairs = Counter(w for t in learned for w in t[1:]), Counter(p for t in learned for p in zip(t, t[1:]))
    seen = lambda of: np.array([(words[a], pairs[a, b], words[b]) for a, b in of]).T
    before, pair, word = seen(pairs.elements()) - 1
    rounded = (language_model._rounded(p) for p in (pair / np.maximum(before, 1), word / (words.total() - 1)))
    data = np.c_[language_model._bucket(before), *rounded, np.ones(len(word))]
    mixture = language_model.Mixture.learn(words.total(), len(words), data)
    expected = Counter((d, round(np.log10(mixture.probability(*seen(zip(tokens(t), tokens(t)[1:])))).sum(), 5)) for d, t in rows)
    assert Counter((r.doc_id, round(r.score, 5)) for r in language_model.score_texts(docs, 7, 2).collect()) == expected


def test_language_model_stores_less_than_the_texts(spark):
    rng = random.Random(10)
    words = [f"{w}{i}" for i, w in enumerate(made_up_words(rng, 3000).split())]
    texts = [(i, " ".join(words[int(3000 ** rng.random()) - 1] for _ in range(400))) for i in range(1000)]
    root = Path(storage.shared_root(spark).removeprefix("file:"))
    files = lambda: {p: p.stat().st_size for p in root.rglob("*.parquet")}
    before = files()
    assert language_model.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), 7, 2).count() == 1000
    assert 0 < sum(n for p, n in files().items() if p not in before) < 0.6 * sum(len(t) for _, t in texts)


def test_language_model_scores_do_not_depend_on_how_rows_are_stored(spark):
    rng = random.Random(8)
    texts = [(i, made_up_words(rng, 40) if i % 5 else "ta ro mi " * 40) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    one, many = (
        {r.doc_id: r.score for r in language_model.score_texts(x, 7, 2).collect()}
        for x in (docs.coalesce(1), docs.repartitionByRange(6, F.col("doc_id") % 5, "doc_id"))
    )
    assert all(abs(one[i] - many[i]) < 1e-6 for i, _ in texts)


def test_passages_are_found_with_edits_and_ordinary_text_is_left_alone(spark):
    rng = random.Random(9)
    items = [(i, made_up_words(rng, 40)) for i in range(5)] + [(9, None), (10, "")]
    changed = items[2][1][:60] + "#" + items[2][1][62:]
    texts = [(1, "before " + items[0][1] + " after"), (2, "x\n" + changed), (3, made_up_words(rng, 400)), (4, None), (5, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 2)}
    first = next(r for r in found if r.doc_id == 1)
    assert (first.start_at, first.end_at, first.edits) == (7, 7 + len(items[0][1]), 0)
    assert 3 in {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()}


def test_excerpts_are_found_wherever_they_start_in_an_item(spark):
    item = made_up_words(random.Random(4), 60)
    changed = lambda x: x[:30] + "#" + x[31:50] + x[51:]
    texts = [(i, "zq, wk: " + f(item[i : i + 80]) + " :kw ,qz") for i in range(0, 80) for f in (str, changed)]
    docs = spark.createDataFrame([*texts, (900, item[:40] + "#" * 40 + item[80:110])], "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in texts)


def test_short_items_are_found_with_their_edits(spark):
    items = [(n, made_up_words(random.Random(n), 9)[:n]) for n in range(12, 30)]
    texts = [(n, "zq, wk: " + x + " :kw ,qz") for n, x in items]
    texts += [(100 + n, "zq, wk: " + x[: n // 2] + "#" + x[n // 2 + 1 :] + " :kw ,qz") for n, x in items]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id for r in found if r.doc_id % 100 == r.item_id} == {*range(12, 30), *range(120, 130)}


def test_repeated_characters_are_searched_fast_and_whole():
    passages = lambda *items: decontamination._passages(tuple(enumerate(items)), 80, 0.05)
    find = lambda known, text: sorted(x for part in known for x in part.find(decontamination.folded(text)))
    words = made_up_words(random.Random(3), 30)
    known = passages("-" * 300, "-=" * 100, words + "=" * 200 + words[::-1])
    start = time.perf_counter()
    assert [x[:3] for x in find(known[:1], "-" * 100_000)] == [(0, 0, 100_000)]
    assert time.perf_counter() - start < 1
    for size in (70, 76, 80, 200, 1000, 5000):
        found = find(known, words[:20] + "-" * size + words[:20])
        assert [x[0] for x in found] == [0] * (size >= 76)
        assert all(abs(a - 20) <= 4 and abs(b - 20 - size) <= 4 for _, a, b, _ in found)
    ((item, begin, end, _),) = find(known, "x" * 500 + words + "=" * 3000 + words[::-1] + "y" * 500)
    assert item == 2 and abs(begin - 500) <= 4 and abs(end - 3500 - 2 * len(words)) <= 4


def labelled(spark, rng, bad):
    texts = [(i, (bad if i % 4 == 0 else lambda t: t)(made_up_words(rng, rng.randrange(60, 200)))) for i in range(600)]
    labels = [(i, int(i % 4 != 0), int(i % 4 == 0)) for i in range(600)]
    return spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scored, truth):
    found = [(r.score > 0.5, r.doc_id % 4 == 0) for r in scored.where("doc_id >= 400").collect()]
    return sum(a == (b == truth) for a, b in found) / len(found)


def test_quality_on_held_out_texts(spark, empty):
    docs, labels = labelled(spark, random.Random(1), lambda t: t.upper().replace(" ", "!! "))
    model = quality.fit_quality(docs, labels.where("doc_id < 400"))
    assert accuracy(quality.score_quality(docs, model), False) > 0.95
    nothing = quality.fit_quality(docs, labels.where("false"))
    assert 0 < quality.score_quality(docs, nothing).first().score < 1
    assert quality.score_quality(empty, model).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    docs, labels = labelled(spark, random.Random(2), lambda t: t.replace(" ", " moron ", 2) + " scum")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 400"))
    assert accuracy(toxicity.score_toxicity(docs, model), True) > 0.95
    assert model.score([b""])[0] < 0.7
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_empty_tables_give_empty_results(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (
        line_dedup.drop_repeated_lines(empty),
        simhash.near_duplicates(empty),
        nearest.nearest(vectors, vectors),
        bpe.decode_ids(bpe.encode_texts(empty)),
        language_model.score_texts(empty, 7, 2),
        decontamination.find_passages(empty, benchmark),
    ):
        assert found.count() == 0
