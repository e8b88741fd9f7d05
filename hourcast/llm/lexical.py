"""Rank documents by the words that they share with a query, skipping those that can't reach the best.

Documents are indexed in blocks: for each term of a block, the documents that hold it and how often.
At query time a block knows the largest impact that each term has in it.  Terms are
taken in pairs, whose intersection lists give the largest impact that both have together; that is
often far less than the sum of the two, as few documents hold both at their best.  The sum over the pairs
bounds every document.  Pairs that can't lift a document to the k-th score by themselves bring up no candidates; they
are only looked up for documents that others brought up, as long as these can still make it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.batches import bytes_of, slices
from hourcast.llm.best import Best
from hourcast.llm.language_model import pack, unpack
from hourcast.sources.storage import write_table

BLOCK_BYTES = 8 << 20
QUERY_BYTES = 8 << 20  # of query text that is searched for at once

# Letters and digits with A-Z lowered, and all that isn't ASCII, make up terms; the rest separates them.
TO_TERMS = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))

INDEX_SCHEMA = "doc_ids binary, sizes binary, terms binary, holders binary, postings binary, counts binary, n_docs long, n_terms long"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TO_TERMS).split()


def _hashes(terms: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t) for t in terms], "<u8")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of neighbouring documents as lists of terms and their postings."""
    ids, texts, numbers, size = [], [], defaultdict(), 0
    numbers.default_factory = numbers.__len__

    def finish() -> pa.RecordBatch:
        sizes = np.array([*map(len, texts)], np.int64)
        doc = np.repeat(np.arange(len(texts)), sizes)
        hashes = _hashes([*numbers])
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        held, counts = np.unique(place[np.concatenate(texts)] * len(texts) + doc, return_counts=True)
        term, posting = np.divmod(held, len(texts))
        row = {
            "doc_ids": np.array(ids, "<i8").tobytes(),
            "sizes": pack(sizes.astype("<i4")),
            "terms": hashes[order].tobytes(),
            "holders": pack(np.bincount(term, minlength=len(order)).astype("<i4")),
            "postings": pack(posting.astype("<i4")),
            "counts": pack(counts.astype("<i4")),
            "n_docs": int((sizes > 0).sum()),
            "n_terms": int(sizes.sum()),
        }
        return pa.RecordBatch.from_pydict({k: [v] for k, v in row.items()})

    for batch in batches:
        for part in slices(batch, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), bytes_of(part.column("text"))):
                ids.append(doc_id)
                texts.append(np.array([*map(numbers.__getitem__, terms_of(text))], np.int64))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield finish()
                    ids.clear(), texts.clear(), numbers.clear()
                    size = 0
    if ids:
        yield finish()


def build_index(docs: DataFrame) -> DataFrame:
    """Index the terms of every text, in blocks; rows without a doc_id are left out.

    A term is an unbroken run of ASCII letters and digits, A-Z lowered, and characters outside ASCII.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return write_table(rows.where(F.col("doc_id").isNotNull()).mapInArrow(_index, INDEX_SCHEMA), "term_index")


def _count_holders(asked: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, holders in zip(batch.column("terms").to_pylist(), batch.column("holders").to_pylist()):
                own = np.frombuffer(terms, "<u8")
                at = np.flatnonzero(np.isin(own, asked, assume_unique=True))
                yield pa.RecordBatch.from_pydict({"term": own[at].view(np.int64), "n": unpack(holders, "<i4")[at].astype(np.int64)})

    return run


class Block:
    """The query terms' postings in one block, with their impacts and what pairs of terms reach together."""

    def __init__(self, row: dict, asked: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
        self.k = k
        self.doc_ids = np.frombuffer(row["doc_ids"], "<i8")
        self.repeats = len(np.unique(self.doc_ids)) < len(self.doc_ids)
        terms, holders = np.frombuffer(row["terms"], "<u8"), unpack(row["holders"], "<i4")
        ends = np.cumsum(holders, dtype=np.int64)
        at = np.searchsorted(terms, asked)
        held = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == asked) if len(terms) else np.array([], int)
        starts, n = ends[at[held]] - holders[at[held]], holders[at[held]].astype(np.int64)
        self.ends = np.cumsum(n)
        place = np.repeat(starts - self.ends + n, n) + np.arange(n.sum())
        self.docs, counts = unpack(row["postings"], "<i4")[place], unpack(row["counts"], "<i4")[place].astype(np.int64)
        length = 10 + 90 * unpack(row["sizes"], "<i4").astype(np.int64) * n_docs // max(n_terms, 1)
        self.impacts = np.repeat(weights[held], n) * (1_000_000_000 * counts // (1000 * counts + 8 * length[self.docs]))
        self.number = dict(zip(held.tolist(), range(len(held))))
        self.most = np.maximum.reduceat(self.impacts, self.ends - n) if len(held) else np.array([], np.int64)
        self.pairs: dict[tuple[int, int], tuple[int, float]] = {}
        self.sums = np.zeros(len(self.doc_ids), np.int64)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.ends[term - 1] if term else 0, self.ends[term])
        return self.docs[part], self.impacts[part]

    def pair(self, a: int, b: int) -> tuple[int, float]:
        """The most that a document gets from both terms, and a score that k documents reach with them."""
        if (a, b) not in self.pairs:
            short, long = sorted((self.postings(a), self.postings(b)), key=lambda x: len(x[0]))
            at = np.minimum(np.searchsorted(long[0], short[0]), len(long[0]) - 1)
            both = long[0][at] == short[0]
            joint = short[1][both] + long[1][at[both]]
            reached = np.partition(joint, -self.k)[-self.k] if len(joint) >= self.k and not self.repeats else -np.inf
            self.pairs[a, b] = max(int(joint.max(initial=0)), int(self.most[a]), int(self.most[b])), reached
        return self.pairs[a, b]

    def search(self, terms: list[int], floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the documents that may reach ``floor`` or the block's own k-th score."""
        own = sorted((self.number[t] for t in terms if t in self.number), key=lambda t: (self.most[t], t))
        groups = [own[i : i + 2] for i in range(len(own) % 2, len(own), 2)]
        known = [(*self.pair(*g), g) for g in groups] + [(int(self.most[t]), -np.inf, [t]) for t in own[: len(own) % 2]]
        floor = max([floor, *(reached for _, reached, _ in known)])
        known.sort(key=lambda x: x[0])
        reach = np.cumsum([most for most, _, _ in known])
        passive = int(np.searchsorted(reach, floor))  # all of these together stay below the floor
        if passive == len(known):
            return np.array([], int), np.array([], np.int64)
        for docs, impacts in (self.postings(t) for _, _, group in known[passive:] for t in group):
            self.sums[docs] += impacts
        found = np.flatnonzero(self.sums)
        scores = self.sums[found]
        self.sums[found] = 0
        for i in range(passive - 1, -1, -1):
            likely = scores + reach[i] >= floor
            found, scores = found[likely], scores[likely]
            for docs, impacts in map(self.postings, known[i][2]):
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                scores = scores + np.where(docs[at] == found, impacts[at], 0)
        likely = scores >= max(floor, 1)
        return found[likely], scores[likely]


def _search(items: list[tuple[int, list[int]]], asked: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            block = Block(row, asked, weights, n_docs, n_terms, k)
            for i, (_, terms) in enumerate(items):
                found, scores = block.search(terms, best.floor[i])
                if len(found):
                    best.add(np.full(len(found), i), block.doc_ids[found], scores)
        ids = np.array([item for item, _ in items], np.int64)
        yield pa.RecordBatch.from_pydict({"item_id": ids[best.queries], "doc_id": best.candidates, "score": best.scores})

    return run


def search_index(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents for each item.

    With N documents that have a term, L terms in all and df documents that hold a term, the term weighs
    floor(1000 * ln((2N + 2) / (2df + 1))).  A document of n terms that holds it tf times gets the weight times
    (10^9 tf) div (1000 tf + 8 (10 + (90 n N) div L)), for each different term of the item.  Documents without a
    positive score aren't returned; equal scores go to the smaller doc_id.

    Rows that repeat a doc_id count as documents of their own, but come up once, with the best score of any.
    Items are rows of item_id and text; of rows that repeat an item_id the smallest text counts, and those without an
    item_id are left out.  Items are searched for in parts of at most 8 MB of text (or one item), one scan of the index each.
    """
    size = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = size["docs"] or 0, size["terms"] or 0
    rows = items.where(F.col("item_id").isNotNull()).groupBy(F.col("item_id").cast("long").alias("item_id"))
    rows = rows.agg(F.coalesce(F.min(F.col("text").cast("string")), F.lit("")).alias("text"))
    parts = max(1, math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / QUERY_BYTES))
    found = None
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()  # about QUERY_BYTES
        wanted = [(r["item_id"], _hashes([*set(terms_of(r["text"].encode()))])) for r in own]
        asked = np.unique(np.concatenate([np.array([], "<u8"), *(terms for _, terms in wanted)]))
        counted = index.select("terms", "holders").mapInArrow(_count_holders(asked), "term long, n long")
        holders = np.zeros(len(asked), np.int64)
        for term, n in counted.groupBy("term").agg(F.sum("n")).collect():  # at most the items' own terms
            holders[np.searchsorted(asked, np.uint64(term % 2**64))] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        numbered = [(item, np.searchsorted(asked, terms).tolist()) for item, terms in wanted]
        scan = _search(numbered, asked, weights, n_docs, n_terms, k)
        one = index.mapInArrow(scan, "item_id long, doc_id long, score long")
        found = one if found is None else found.unionByName(one)
    best = found.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
