"""Token alignment, exact product search and ranked lexical search against brute force.

All rows are made up for the tests, odd ones included: nulls, empty and very long texts, ties, repeated rows.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hourcast.llm import alignment, inner_product, lexical, queries

SCHEMA = "doc_id long, text string, score string, n_a string, rank string"
VECTORS = "vec_id long, embedding array<double>, score string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    parts = ["the", "Rain", "mưa", "日本", "  ", "\n", "\t", "it's", "12", "<s>", "<|endoftext|>", "!?", "😀", "ed", "　"]
    rows = [(i, " ".join(rng.choice(parts) + rng.choice(["", "ing", ","]) for _ in range(rng.randrange(40)))) for i in range(80)]
    rows += [(80, None), (81, ""), (82, " "), (83, "a ▁ b"), (84, "ab " * 400_000), (85, "x" * 3000), (3, rows[3][1]), (86, rows[4][1])]
    return rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def byte_offsets(parts):
    ends, at = [], 0
    for part in parts:
        at += len(part)
        ends.append(at)
    return ends


def direct_alignment(text, a, b):
    """Groups of (A ids, B ids), found by walking over both lists; none if B doesn't give the text back."""
    whole = (" " + (text or "")).encode()
    ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
    pieces = [b.id_to_piece(i) for i in ids_b]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
    if not text or b"".join(bytes_b) != whole:
        return []
    # Each character of a byte-level token stands for one byte.
    lengths_a = [len(a.id_to_token(i)) for i in ids_a]
    ends_a, ends_b = byte_offsets([" " * n for n in lengths_a]), byte_offsets(bytes_b)
    groups, i, j = [], 0, 0
    for n, end in enumerate(ends_a):
        m = j
        while m < len(ends_b) and ends_b[m] < end:
            m += 1
        if m < len(ends_b) and ends_b[m] == end:
            groups.append((ids_a[i : n + 1], ids_b[j : m + 1]))
            i, j = n + 1, m + 1
    return groups


def test_alignment_matches_a_direct_walk(spark, docs, rows):
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    found = [(doc, direct_alignment(text, a, b)) for doc, text in rows]
    links = [Counter((x, y) for left, right in groups for x in left for y in right) for _, groups in found]
    held = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    expected = Counter()
    for (doc, groups), own in zip(found, links):
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(n for pair, n in own.items() if held[pair] == most[pair[0]])
        counts = sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), own.total(), best
        expected[(doc, *counts, sum(n * held[pair] for pair, n in own.items()), text)] += 1
    rated = alignment.rate_links(alignment.align_texts(docs), alignment.pieces_size())
    assert rated.columns == ["doc_id", "text", "score", "n_a", "rank", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(tuple(r) for r in rated.select(columns).collect()) == expected
    assert found[83] == (83, []) and found[84][1]  # the mark for a space can't be told from a space


def test_digests_of_aligned_texts(spark, rows, tmp_path):
    spark.createDataFrame([r for r in rows if r[0] < 10], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    groups = {r.doc_id: r.groups for r in alignment.align_texts(spark.createDataFrame(rows[:10], "doc_id long, text string")).collect()}
    assert {i: r.groups_sha256 for i, r in out.items()} == {i: hashlib.sha256(g.encode()).hexdigest() if g else "" for i, g in groups.items()}


def direct_products(rows, asked, k, scale):
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    wanted = {}
    for query, vector in usable:
        if query in asked:
            best = {}
            for i, v in usable:
                if i != query and len(v) == len(vector):
                    score = min(max(sum(x * y for x, y in zip(v, vector)), -(2**63)), 2**63 - 1)
                    best[i] = max(best.get(i, score), score)
            ranked = sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k]
            wanted |= {(query, rank): pair for rank, pair in enumerate(ranked, 1)}
    return wanted


@pytest.mark.parametrize("clustered", [False, True])
def test_largest_products_match_brute_force(spark, clustered, monkeypatch):
    monkeypatch.setattr(inner_product, "BLOCK_ROWS", 4)
    monkeypatch.setattr(inner_product, "PACK_ROWS", 16)
    monkeypatch.setattr(inner_product, "RANGE_BYTES", 2000)  # several ranges
    rng = np.random.default_rng(7)
    centres = np.repeat(rng.standard_normal((10, 6)), 20, axis=0) * (5 if clustered else 0)
    rows = [(i, v.tolist()) for i, v in enumerate(centres + rng.standard_normal((200, 6)))]
    rows += [(200, rows[7][1]), (201, rows[7][1]), (9, rows[8][1]), (202, None), (203, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (204, [math.nan] * 6)]
    rows += [(205, [math.inf] * 6), (206, [0.0] * 6), (207, [1.0, 2.0]), (208, [3.0, 1.0]), (None, [1.0] * 6), (210, [1e9] * 6), (212, [])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], VECTORS)
    asked = {i for i, _ in rows if i is not None and i % 5 == 0}
    out = inner_product.largest_products(vectors, vectors.where(F.col("vec_id").isin(*asked)), k=4)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in out.collect()}
    assert got == direct_products(rows, asked, 4, 256) and len(got) > 100


def test_scores_beyond_64_bits_stay_at_the_end(spark):
    rows = [(0, [1e17, 1e17]), (1, [1e17, 1.0]), (2, [-1e17, 0.0]), (3, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = inner_product.largest_products(vectors, vectors.where("vec_id = 0"), k=3, scale=1)
    assert [(r.vec_id, r.score) for r in out.orderBy("rank").collect()] == [(1, 2**63 - 1), (3, 2 * 10**17), (2, -(2**63))]


def direct_ranking(rows, items, k):
    lower = lambda text: "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    counted = [(i, Counter(split(text))) for i, text in rows if i is not None]
    total, filled = sum(c.total() for _, c in counted), sum(1 for _, c in counted if c)
    wanted = {}
    for item, text in items:
        best = Counter()
        for term in set(split(text)):
            holders = sum(term in c for _, c in counted)
            weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holders + 1)))
            for row, (_, c) in enumerate(counted):
                if term in c:
                    length = 100 - 90 + 90 * c.total() * filled // total
                    best[row] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * length))
        scores = {}
        for row, score in best.items():
            scores[counted[row][0]] = max(score, scores.get(counted[row][0], 0))
        ranked = sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:k]
        wanted |= {(item, rank): pair for rank, pair in enumerate(ranked, 1)}
    return wanted


@pytest.mark.parametrize("block_bytes, query_bytes", [(1 << 20, 1 << 20), (2000, 200)])
def test_lexical_ranking_matches_brute_force(spark, block_bytes, query_bytes, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical, "QUERY_BYTES", query_bytes)
    rng = random.Random(11)
    words = [rng.choice(["ta", "Ro", "mi", "né"]) + rng.choice(["lo", "ki", "va", "9"]) + rng.choice(["", "s", "日"]) for _ in range(60)]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.12)), 59)] + rng.choice(["", ".", "-x"]) for _ in range(n))
    rows = [(i, text(rng.randrange(60))) for i in range(300)]
    rows += [(300, rows[5][1]), (301, rows[5][1]), (5, rows[6][1]), (302, None), (303, ""), (304, "!?"), (305, text(20_000)), (None, rows[5][1])]
    items = [(i, text(rng.randrange(1, 25))) for i in range(12)] + [(12, None), (13, "unheard of"), (14, rows[5][1]), (15, words[0])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([*items, (14, rows[5][1]), (None, "ta")], "item_id long, text string")
    out = lexical.search_index(lexical.build_index(docs), asked, k=6)
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in out.collect()}
    assert got == direct_ranking(rows, items, 6) and len(got) > 60


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert alignment.rate_links(alignment.align_texts(none), alignment.pieces_size()).count() == 0
    vectors = spark.createDataFrame([], VECTORS)
    assert inner_product.largest_products(vectors, vectors).count() == 0
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical.search_index(lexical.build_index(none), items).count() == 0
    assert lexical.search_index(lexical.build_index(docs.limit(5)), items.limit(0)).count() == 0
