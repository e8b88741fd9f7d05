"""Drop lines that many documents repeat, without joining lines to documents.

The lines found in enough documents are the only ones that can be dropped.  They
are dealt into shards; each shard holds a minimal perfect hash of its lines and,
at the positions that it assigns, a fingerprint, the number of documents and the
largest document id.  Documents then look their own lines up in these arrays.

The arrays take about 25 bytes a repeated line.  They are broadcast in groups of
shards that stay under a byte limit.  If there is more than one group, the
documents are written and read again after each, so memory stays bounded and the
number of passes grows with the number of repeated lines.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.batches import WHITE, add_columns, bytes_of, make_rows
from hourcast.sources.storage import write_table

SHARD_LINES = 100_000
LINE_BYTES = 25
SHARD_SCHEMA = "shard long, levels array<binary>, fingerprints binary, counts binary, keepers binary"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The line without outer white space and with A-Z lowered; None if it is shorter than ``min_chars``."""
    key = line.strip(WHITE).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return key


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two unsigned 64-bit hashes of each key: one gives its position, one is its fingerprint."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _cells(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (_mix(hashes[:, 0] + _mix(hashes[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Assigns each of n known keys its own position from 0 to n-1.

    Each level is a bit array.  A key that is alone in its cell is settled there,
    the others move on to the next level; the position is the number of settled
    cells before it.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, start = [], 0
        for bits in levels:
            self.ranks.append(start + np.cumsum(bits, dtype=np.int64) - 1)
            start += int(bits.sum())
        self.size = start

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        levels = []
        while len(hashes):
            size = 8 * math.ceil(len(hashes) / 4)
            cells = _cells(hashes, len(levels), size)
            alone = np.bincount(cells, minlength=size) == 1
            levels.append(alone)
            hashes = hashes[~alone[cells]]
        return cls(levels)

    @classmethod
    def unpack(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x, np.uint8)).astype(bool) for x in levels])

    def pack(self) -> list[bytes]:
        return [np.packbits(x).tobytes() for x in self.levels]

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each key; a key that isn't known gets any position, or -1."""
        out = np.full(len(hashes), -1, np.int64)
        left = np.arange(len(hashes))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            if not len(left):
                break
            cells = _cells(hashes[left], level, len(bits))
            settled = bits[cells]
            out[left[settled]] = ranks[cells[settled]]
            left = left[~settled]
        return out


class Shard:
    """One shard's arrays, ready for look-ups."""

    def __init__(self, levels: list[bytes], fingerprints: bytes, counts: bytes, keepers: bytes):
        self.hash = PerfectHash.unpack(levels)
        self.fingerprints = np.frombuffer(fingerprints, "<u8")
        self.counts = np.frombuffer(counts, "<u4")
        self.keepers = np.frombuffer(keepers, "<i8")

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each line, the documents that hold it (0: not in this shard) and the largest id."""
        at = self.hash.positions(hashes)
        known = at >= 0
        known[known] = self.fingerprints[at[known]] == hashes[known, 1]
        at = np.where(known, at, 0)
        return np.where(known, self.counts[at], 0), np.where(known, self.keepers[at], -1)


def _build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    hashes = lines[["slot", "print"]].to_numpy(np.int64).view(np.uint64)
    index = PerfectHash.build(hashes)
    at = index.positions(hashes)
    fingerprints, counts, keepers = (np.empty(len(at), t) for t in ("<u8", "<u4", "<i8"))
    fingerprints[at] = hashes[:, 1]
    counts[at] = lines["n"].clip(upper=2**32 - 1)
    keepers[at] = lines["keeper"]
    row = (lines["shard"].iloc[0], index.pack(), fingerprints.tobytes(), counts.tobytes(), keepers.tobytes())
    return pd.DataFrame([row], columns=["shard", "levels", "fingerprints", "counts", "keepers"])


def repeated_lines(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    """Hashes of the lines found in at least ``min_docs`` documents, with their number and the largest doc_id."""

    def lines_of(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        keys, counts = [], []
        for text in bytes_of(batch.column("text")):
            found = {line_key(x, min_chars) for x in text.split(b"\n")} - {None}
            keys.extend(found)
            counts.append(len(found))
        hashes = _hashes(keys).view(np.int64)
        rows = np.repeat(np.arange(len(counts)), counts)
        return {
            "slot": pa.array(hashes[:, 0]),
            "print": pa.array(hashes[:, 1]),
            "doc_id": batch.column("doc_id").take(pa.array(rows)),
        }

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return (
        make_rows(rows, "text", "slot long, print long, doc_id long", lines_of)
        .groupBy("slot", "print")
        .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_docs)
    )


def index_lines(repeated: DataFrame, n_shards: int) -> DataFrame:
    """One row of arrays for each shard of the repeated lines."""
    shard = F.pmod(F.col("slot"), F.lit(n_shards)).alias("shard")
    return repeated.select(shard, "slot", "print", "n", "keeper").groupBy("shard").applyInPandas(_build_shard, SHARD_SCHEMA)


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 3,
    min_chars: int = 20,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, but in the largest doc_id.

    Lines are compared without outer white space and with A-Z lowered; lines of
    fewer than ``min_chars`` characters always stay.  ``text`` is replaced and
    ``n_lines`` (before) and ``n_dropped`` are added, replacing columns of those
    names.  A null or empty text is one empty line and comes back empty.  Rows that
    repeat a doc_id count as one document and get the same decision; a null doc_id
    isn't counted, and such a row never keeps a repeated line.
    """
    repeated = write_table(repeated_lines(docs, min_docs, min_chars), "repeated_lines")
    n = repeated.count()
    n_shards = max(1, math.ceil(n / SHARD_LINES))
    index = write_table(index_lines(repeated, n_shards), "line_index")
    per_pass = max(1, broadcast_bytes // (SHARD_LINES * LINE_BYTES))
    out = docs.withColumns({"n_lines": F.lit(None).cast("long"), "n_dropped": F.lit(0).cast("long")})
    for first in range(0, n_shards, per_pass):
        group = index.where(F.col("shard").between(first, first + per_pass - 1)).collect()
        out = _drop(out, {r["shard"]: tuple(r)[1:] for r in group}, n_shards, min_docs, min_chars)
        if n_shards > per_pass:
            out = write_table(out, "deduplicated_lines")
    return out


def _drop(docs: DataFrame, group: dict[int, tuple], n_shards: int, min_docs: int, min_chars: int) -> DataFrame:
    """Look the documents' lines up in one group of shards and drop those that another document keeps."""
    sent = docs.sparkSession.sparkContext.broadcast(group)
    ready: dict[int, Shard] = {}

    def drop(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not ready:
            ready.update({k: Shard(*v) for k, v in sent.value.items()})
        ids = batch.column("doc_id").cast(pa.int64()).to_pylist()
        before = batch.column("n_dropped").to_pylist()
        total = batch.column("n_lines").to_pylist()
        lines = [
            [] if n is not None and n == gone else text.split(b"\n")
            for text, n, gone in zip(bytes_of(batch.column("text")), total, before)
        ]
        where, keys = [], []
        for i, own in enumerate(lines):
            for j, line in enumerate(own):
                if key := line_key(line, min_chars):
                    where.append((i, j))
                    keys.append(key)
        hashes = _hashes(keys)
        shards = hashes[:, 0].view(np.int64) % n_shards
        order = np.argsort(shards, kind="stable")
        dropped: list[set[int]] = [set() for _ in lines]
        for part in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
            if len(part) and (shard := ready.get(int(shards[part[0]]))):
                counts, keepers = shard.look_up(hashes[part])
                for k in np.flatnonzero(counts >= min_docs):
                    i, j = where[part[k]]
                    if ids[i] != keepers[k]:
                        dropped[i].add(j)
        return {
            "text": pa.array(
                [b"\n".join(x for j, x in enumerate(own) if j not in gone) for own, gone in zip(lines, dropped)],
                pa.binary(),
            ).cast(pa.string()),
            "n_lines": pa.array([len(own) if n is None else n for own, n in zip(lines, total)], pa.int64()),
            "n_dropped": pa.array([n + len(gone) for n, gone in zip(before, dropped)], pa.int64()),
        }

    return add_columns(docs, "text", "text string, n_lines long, n_dropped long", drop)
