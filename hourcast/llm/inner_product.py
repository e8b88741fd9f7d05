"""Exact search for the largest integer inner products, block by block.

Vectors become whole numbers and are packed into blocks of neighbouring rows.  A block keeps
the largest and smallest value of each component, so a query knows how much any vector of the block
can reach at most.  It visits blocks in descending order of that bound, and stops
at the first that stays below the k-th score found.

Every query has to meet every block.  Blocks are gathered in ranges of bounded size, one task
holds one range, and the queries stream past it in groups; no side is ever whole in one place.
How much the bounds save depends on the vectors: blocks of similar ones are skipped, blocks that
spread evenly in all directions seldom are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.best import Best
from hourcast.sources.storage import write_table

BLOCK_ROWS = 256
PACK_ROWS = 2048  # rows that move together; queries are compared in groups of this size
RANGE_BYTES = 64 << 20
LIMIT = float(2**63 - 1)

PACK_SCHEMA = "size int, ids binary, components binary"


def whole_components(vectors: DataFrame, scale: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, components): floor(scale * x) of each component x, for rows with an id and only finite components."""
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("x"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return rows.where(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform("x", lambda x: F.floor(x * F.lit(float(scale)))).alias("components")
    )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring vectors of one length as one row."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("components"))
        for size in sizes.unique().to_pylist():
            same = batch.filter(pc.equal(sizes, size))
            for part in (same.slice(i, PACK_ROWS) for i in range(0, same.num_rows, PACK_ROWS)):
                ids, values = (x.to_numpy(zero_copy_only=False) for x in (part.column("vec_id"), part.column("components").flatten()))
                small = np.iinfo(np.int32)
                fits = len(values) == 0 or (values.min() >= small.min and values.max() <= small.max)
                packed = values.astype("<i4" if fits else "<i8").tobytes()
                yield pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32()), "ids": [ids.tobytes()], "components": [packed]})


def _unpack(size: int, ids: bytes, components: bytes) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, "<i8")
    kind = "<i8" if len(components) == 8 * size * len(own) else "<i4"
    return own, np.frombuffer(components, kind).reshape(len(own), size)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact inner products of whole-number rows; beyond 64 bits, the nearest 64-bit integer."""
    most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if most < 2**24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if most < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    exact = a.astype(object) @ b.astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


class Blocks:
    """One range of vectors of one length, in blocks with the extremes of every component."""

    def __init__(self, ids: np.ndarray, components: np.ndarray):
        starts = range(0, len(ids), BLOCK_ROWS)
        self.blocks = [(ids[i : i + BLOCK_ROWS], components[i : i + BLOCK_ROWS]) for i in starts]
        self.highest, self.lowest = (np.array([f(x, axis=0) for _, x in self.blocks], float) for f in (np.max, np.min))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """What no vector of a block exceeds, for each query; a little more, to allow for rounding."""
        q = queries.astype(float)
        bounds = np.maximum(q, 0) @ self.highest.T + np.minimum(q, 0) @ self.lowest.T
        size = np.maximum(np.abs(self.highest), np.abs(self.lowest))
        return np.minimum(bounds + np.abs(q) @ size.T * 1e-12, LIMIT)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of queries, candidates' ids and scores: the ``k`` best of each query, its own id left out."""
        best = Best(len(ids), k)
        bounds = self.bounds(queries)
        order = np.argsort(-bounds, axis=1, kind="stable")
        waiting = np.arange(len(ids))
        for turn in order.T:
            waiting = waiting[bounds[waiting, turn[waiting]] >= best.floor[waiting]]  # later blocks promise no more
            for block in np.unique(turn[waiting]):
                asking = waiting[turn[waiting] == block]
                candidates, components = self.blocks[block]
                scores = products(queries[asking], components)
                row, column = np.nonzero((scores >= best.floor[asking][:, None]) & (candidates != ids[asking][:, None]))
                best.add(asking[row], candidates[column], scores[row, column])
        return best.queries, best.candidates, best.scores


def _meet(k: int):
    """Rows come sorted by range, the range's vectors before the queries."""

    def found(blocks: dict[int, Blocks], row: dict) -> Iterator[pa.RecordBatch]:
        if row["size"] in blocks:
            ids, queries = _unpack(row["size"], row["ids"], row["components"])
            query, candidate, score = blocks[row["size"]].search(ids, queries, k)
            yield pa.RecordBatch.from_pydict({"query_id": ids[query], "vec_id": candidate, "score": score})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, blocks = None, {}, {}
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            if row["range_no"] != current:
                current, parts, blocks = row["range_no"], {}, {}
            if not row["asks"]:
                parts.setdefault(row["size"], []).append(_unpack(row["size"], row["ids"], row["components"]))
                continue
            if parts:
                blocks = {size: Blocks(*map(np.concatenate, zip(*own))) for size, own in parts.items()}
                parts = {}
            yield from found(blocks, row)

    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` vectors with the largest inner product with each query.

    Every component x counts as floor(scale * x), and scores are exact 64-bit integers; one that needs more
    bits becomes the nearest 64-bit integer.  ``queries`` and ``vectors`` have vec_id and embedding.  A query's own id
    isn't a candidate.  Equal scores go to the smaller vec_id; rows that repeat a vec_id are one candidate, with the best
    score of any, and one query, with any of its vectors.  Only vectors of the query's length are candidates.  Rows with
    a null id, or whose vector is null or holds a null or non-finite component, take no part.
    """
    packed = write_table(whole_components(vectors, scale).mapInArrow(_pack, PACK_SCHEMA), "packed_vectors")
    total = packed.agg(F.sum(F.length("components"))).first()[0] or 0
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    ranges = max(math.ceil(total / RANGE_BYTES), min(slots, math.ceil(total / (BLOCK_ROWS * 1024))), 1)
    in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    held = packed.withColumn("range_no", F.pmod(F.spark_partition_id() + in_partition, F.lit(ranges)).cast("int"))
    asked = whole_components(queries, scale).dropDuplicates(["vec_id"]).mapInArrow(_pack, PACK_SCHEMA)
    asked = asked.withColumn("range_no", F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))))
    rows = held.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
    dealt = rows.repartitionById(ranges, F.col("range_no")).sortWithinPartitions("range_no", "asks")
    found = dealt.mapInArrow(_meet(k), "query_id long, vec_id long, score long")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
