"""Nearest vectors by cosine, found with randomly rotated one-bit codes.

Every vector is scaled to length one, rotated at random and reduced to the signs
of its components.  With one number beside it, the inner product of code and vector,
the code gives an estimate of the cosine to any query and a bound on its error.
A search scans the codes; only vectors whose bound reaches the best found so far
are compared in full.  There is no training: every row is in the index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.sources.storage import write_table

SEED = 20240301
BLOCK = 2048


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same one everywhere."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows, apart for each length of vector."""
    lengths = pc.list_value_length(batch.column("embedding"))
    for n in lengths.unique():
        yield batch.filter(pc.equal(lengths, n))


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, embedding) of the rows that can be compared.

    Rows with a null id, or whose vector is null, all zero or holds a null or
    non-finite component, are left out.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("embedding"))
    infinity = F.lit(math.inf)
    return rows.where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity))
        & F.exists("embedding", lambda x: x != 0)
    )


def build_index(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, code, agreement) for usable vectors: packed signs and the code's inner product with its vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_length(batch):
                x = _matrix(part.column("embedding"))
                turned = _unit(x) @ rotation(x.shape[1])
                codes = np.packbits(turned > 0, axis=1)
                agreement = np.abs(turned).sum(axis=1) / math.sqrt(x.shape[1])
                arrays = [*part.columns, pa.array(map(bytes, codes), pa.binary()), pa.array(agreement)]
                yield pa.RecordBatch.from_arrays(arrays, names=["vec_id", "embedding", "code", "agreement"])

    return vectors.mapInArrow(encode, "vec_id long, embedding array<double>, code binary, agreement double")


def _unit(x: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that no square over- or underflows.
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Search:
    """The best candidates so far for a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, deviations: float):
        self.ids, self.k, self.deviations = ids, k, deviations
        self.size = vectors.shape[1]
        self.unit = _unit(vectors)
        self.turned = (self.unit @ rotation(self.size)).astype(np.float32)
        self.queries, self.cosines, self.candidates = np.array([], int), np.array([]), np.array([], np.int64)
        self.floor = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, agreement: np.ndarray) -> None:
        signs = np.unpackbits(codes, axis=1, count=self.size).astype(np.float32) * 2 - 1
        estimate = (signs @ self.turned.T) / (math.sqrt(self.size) * agreement[:, None]).astype(np.float32)
        spread = np.sqrt(np.maximum(1 - agreement**2, 0) / max(self.size - 1, 1)) / agreement
        error = (self.deviations * spread + 1e-6)[:, None]
        own = ids[:, None] == self.ids[None, :]
        floor = self.floor
        if len(ids) >= self.k:
            lower = np.where(own, -np.inf, estimate - error)
            order = np.argsort(ids, kind="stable")
            firsts = np.flatnonzero(np.r_[True, np.diff(ids[order]) != 0])
            if len(firsts) < len(ids):  # rows of one id count once, with the best of them
                lower = np.maximum.reduceat(lower[order], firsts, axis=0)
            if len(lower) >= self.k:
                floor = np.maximum(floor, np.partition(lower, -self.k, axis=0)[-self.k])
        candidate, query = np.nonzero((estimate + error >= floor[None, :]) & ~own)
        unit = _unit(vectors)
        cosine = np.concatenate(
            [np.einsum("ij,ij->i", unit[candidate[i : i + 65536]], self.unit[query[i : i + 65536]]) for i in range(0, len(query), 65536)]
            or [np.array([])]
        )
        self._merge(query, cosine, ids[candidate])

    def _merge(self, query: np.ndarray, cosine: np.ndarray, ids: np.ndarray) -> None:
        query, cosine = np.r_[self.queries, query], np.r_[self.cosines, cosine]
        ids = np.r_[self.candidates, ids]
        order = np.lexsort((-cosine, ids, query))
        query, cosine, ids = query[order], cosine[order], ids[order]
        new = np.r_[True, (np.diff(query) != 0) | (np.diff(ids) != 0)][: len(query)]  # the best row of each id
        query, cosine, ids = query[new], cosine[new], ids[new]
        order = np.lexsort((ids, -cosine, query))
        query, cosine, ids = query[order], cosine[order], ids[order]
        starts = np.searchsorted(query, query, side="left")
        best = np.arange(len(query)) - starts < self.k
        self.queries, self.cosines, self.candidates = query[best], cosine[best], ids[best]
        last = np.arange(len(query)) - starts == self.k - 1
        self.floor[query[last]] = cosine[last]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, deviations: float = 3.0, block_rows: int = 4096) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's ``k`` nearest by cosine.

    ``queries`` and ``vectors`` have vec_id and embedding; a query's own id isn't a
    candidate.  Ties go to the smaller vec_id, and repeated rows of one vec_id count
    as one candidate, with the best score of any.  Only vectors of the query's length are
    candidates.  Rows that can't be compared take no part (see usable_vectors).
    ``deviations`` widens the error bound: at 3, a neighbour is missed about once in
    a thousand times.  Queries are dealt into blocks of about ``block_rows``, and
    each block scans the index once, in parallel, sending on k rows a query from each task.
    """
    index = write_table(build_index(usable_vectors(vectors)), "vector_codes")
    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    blocks = max(1, math.ceil(asked.count() / block_rows))
    found = None
    for block in range(blocks):
        part = _search(index, asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block), k, deviations)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(index: DataFrame, queries: DataFrame, k: int, deviations: float) -> DataFrame:
    rows = queries.collect()  # one block, bounded by its number of rows
    asked: dict[int, list] = {}
    for r in rows:
        asked.setdefault(len(r["embedding"]), []).append(r)
    blocks = [(np.array([r["vec_id"] for r in own], np.int64), np.array([r["embedding"] for r in own])) for own in asked.values()]
    sent = index.sparkSession.sparkContext.broadcast(blocks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {vectors.shape[1]: Search(own, vectors, k, deviations) for own, vectors in sent.value}
        for batch in batches:
            for part in (same.slice(i, BLOCK) for same in _by_length(batch) for i in range(0, same.num_rows, BLOCK)):
                x = _matrix(part.column("embedding"))
                search = searches.get(x.shape[1])
                if search is None:
                    continue
                codes = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(x), -1)
                search.add(
                    part.column("vec_id").to_numpy(zero_copy_only=False), x, codes, part.column("agreement").to_numpy(zero_copy_only=False)
                )
        for search in searches.values():
            yield pa.RecordBatch.from_pydict(
                {"query_id": search.ids[search.queries], "vec_id": search.candidates, "score": search.cosines}
            )

    return index.mapInArrow(scan, "query_id long, vec_id long, score double")
