"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles.  To find all fingerprints that differ in at most r bits without
comparing all of them, each of the 64 bit positions gets a non-zero label of r+1
bits.  There is one table for each non-zero vector of r+1 bits; it keeps the
positions whose label has an odd number of ones in common with the vector.  The
labels of any r positions leave some vector that has an even number in common with
all of them, so two fingerprints that differ in r positions or fewer agree
wholly in that table: no pair is missed, and about half of the bits still decide.

Only distinct fingerprints are compared, so any number of exact copies counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.batches import add_columns, bytes_of, make_rows
from hourcast.llm.components import connected_components
from hourcast.sources.storage import write_table

SEED = 42
SHORT_RUN = 32


def fingerprint(text: bytes, words: int) -> int:
    """The 64-bit SimHash of the text's word shingles, with A-Z lowered; zero if it has no word."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(x) + 1 for x in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(tokens) - words + 1)
    digest = xxhash.xxh64_intdigest
    last = ends[-n:].tolist()
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > n
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with its fingerprint as a signed long in ``fingerprint``."""

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        values = np.array([fingerprint(x, words) for x in bytes_of(batch.column("text"))], np.uint64)
        return {"fingerprint": pa.array(values.view(np.int64))}

    return add_columns(docs, "text", "fingerprint long", run)


def covering_masks(radius: int) -> np.ndarray:
    """Masks of 64 bits; any ``radius`` bit positions lie wholly outside at least one of them."""
    vectors = np.arange(1, 2 ** (radius + 1), dtype=np.uint64)
    labels = vectors[np.arange(64) % len(vectors)]
    odd = np.bitwise_count(vectors[:, None] & labels[None, :]) % 2 == 1
    return (odd * (np.uint64(1) << np.arange(64, dtype=np.uint64))).sum(axis=1, dtype=np.uint64)


def _links_of_run(own: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what a long run connects: each value is met once, by the first that reaches it."""
    found, left = [], own
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            near = np.bitwise_count(left ^ reached[0]) <= radius
            if near.any():
                new = left[near]
                found.append((np.repeat(reached[:1], len(new)), new))
                reached, left = np.concatenate([reached, new]), left[~near]
            reached = reached[1:]
    return found


def links_in_buckets(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of close values within runs of equal keys, enough to connect all that are connected there."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
    lengths = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    for start, n in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN]):
        for a, b in _links_of_run(values[start : start + n], radius):
            left.append(a)
            right.append(b)
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    for step in range(1, min(SHORT_RUN, int(lengths.max(initial=1)))):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & short[step:])
        near = same[np.bitwise_count(values[same] ^ values[same + step]) <= radius]
        left.append(values[near])
        right.append(values[near + step])
    empty = [np.array([], np.uint64)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def close_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``radius`` bits apart.

    They connect exactly what all such pairs connect, without listing them all.
    """
    masks = covering_masks(radius)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for table, mask in enumerate(masks):
                keys = ((values & mask) * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(table)
                yield pa.RecordBatch.from_pydict({"bucket": keys.view(np.int64), "fingerprint": values.view(np.int64)})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.array([], np.int64), np.array([], np.int64)
        for batch in batches:
            keys = np.r_[kept[0], batch.column("bucket").to_numpy(zero_copy_only=False)]
            values = np.r_[kept[1], batch.column("fingerprint").to_numpy(zero_copy_only=False)]
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            kept = keys[whole:], values[whole:]
            yield pairs(keys[:whole], values[:whole])
        yield pairs(*kept)

    def pairs(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = links_in_buckets(keys, values.view(np.uint64), radius)
        return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    buckets = fingerprints.select("fingerprint").mapInArrow(spread, "bucket long, fingerprint long")
    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs`` (doc_id, text, any others).

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id that the links reach, its own included.  Null
    and empty texts have fingerprint zero and are linked like any others.  Rows
    that repeat a doc_id stay; a null doc_id never names a component, and a component
    of such rows alone has a null one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marked = write_table(with_fingerprints(rows, words).select("doc_id", "fingerprint"), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = write_table(rooted.join(named, "root").select("fingerprint", "component_id"), "components")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs`` that name their component: one document of each group, the smallest doc_id.

    Rows that repeat a doc_id are reduced to one; rows without a doc_id have no
    identity to choose by and all stay.
    """
    found = near_duplicates(docs, words, radius)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    chosen = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(docs.where("doc_id IS NULL"))
