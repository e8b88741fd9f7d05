"""Align the tokens that two tokenizers make of one text, and count which tokens stand for each other.

Both tokenizers split the same bytes, so a text falls into groups wherever a token of each ends
at the same byte.  The tokens of one side of a group are linked with those of the other side.

A pair of ids is worth more the more documents link it.  Documents are read in blocks; a block
lists its distinct pairs once, Spark adds the lists up, and every block gets the totals of its own pairs
back.  So a frequent pair moves once for each block, not once for each document.
"""

from __future__ import annotations

import os
import random
import re
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from hourcast.llm.batches import add_columns
from hourcast.llm.bpe import PATTERN, read_ranks
from hourcast.sources.storage import write_table

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"

# Neither tokenizer joins anything across a space between two visible characters.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
PART_CHARACTERS = 1 << 20
LARGE_GROUP = 4096

SLICE_BYTES = 2 << 20

# A block's first row lists the block's pairs of ids and how many documents hold each; places count in that list.
LINKS = "block long, places array<int>, place_times array<long>, block_pairs array<long>, block_docs array<long>"
ALIGNED = f"n_a long, n_b long, n_groups long, n_links long, groups string, {LINKS}"


def parts_of(text: str) -> list[str]:
    """Cut a long text between words; each part but the first has lost the space before it.

    Both sides have a token that ends there, so the parts can be aligned by themselves.
    """
    parts, start = [], 0
    while cut := BETWEEN_WORDS.search(text, start + PART_CHARACTERS):
        parts.append(text[start : cut.start()])
        start = cut.end()
    return [*parts, text[start:]] if text else []


def cut_groups(ends_a: list[int], ends_b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before each byte at which a token of both ends, from 0 on."""
    at_a, at_b = dict(zip(ends_a, count(1))), dict(zip(ends_b, count(1)))
    common = sorted(at_a.keys() & at_b.keys())
    return np.array([0, *map(at_a.__getitem__, common)]), np.array([0, *map(at_b.__getitem__, common)])


class Aligner:
    """Both tokenizers, and what their ids stand for."""

    def __init__(self, ranked: list[bytes], pieces: bytes):
        ranks = {token: rank for rank, token in enumerate(ranked)}
        self.encode_a = tiktoken.Encoding("ranked", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.lengths_a, self.lengths_b = (np.array([*map(len, x)]) for x in (ranked, self.bytes_b))
        # Each id as text, with what may follow it: more of its side, or the end of the side.
        self.names = [f"{i}{end}" for n, ends in ((len(ranked), ",|"), (len(self.bytes_b), ",;")) for end in ends for i in range(n)]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, text: str) -> tuple | None:
        """The text's counts, groups and links; nothing if it is empty or B changes it."""
        parts = [self._align_part(x) for x in parts_of(text)]
        if None in parts or not parts:
            return None
        n_a, n_b, n_groups, n_links, groups, pairs, times = zip(*parts)
        return sum(n_a), sum(n_b), sum(n_groups), sum(n_links), ";".join(groups), b"".join(pairs), b"".join(times)

    def _align_part(self, text: str) -> tuple | None:
        ids = self.b.encode(text)
        if b"".join([self.bytes_b[x] for x in ids]) != b" " + text.encode():
            return None
        a, b = np.array(self.encode_a(" " + text), np.int32), np.array(ids, np.int32)
        cut_a, cut_b = cut_groups(np.cumsum(self.lengths_a[a]).tolist(), np.cumsum(self.lengths_b[b]).tolist())
        pairs, times = self._links(a, b, cut_a, cut_b)
        return len(a), len(b), len(cut_a) - 1, int(times.sum()), self._text(a, b, cut_a, cut_b), pairs.tobytes(), times.tobytes()

    def _text(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> str:
        name_a, name_b = a.copy(), b + 2 * len(self.lengths_a)
        name_a[cut_a[1:] - 1] += len(self.lengths_a)
        name_b[cut_b[1:] - 1] += len(self.bytes_b)
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.repeat(cut_b[:-1], np.diff(cut_a))] = name_a
        names[np.arange(len(b)) + np.repeat(cut_a[1:], np.diff(cut_b))] = name_b
        return "".join(map(self.names.__getitem__, names.tolist()))[:-1]

    def _links(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of ids and how often each occurs; pairs may come up again."""
        n_a, n_b = np.diff(cut_a), np.diff(cut_b)
        n = n_a * n_b
        large = np.flatnonzero(n > LARGE_GROUP)
        n[large] = 0
        group = np.repeat(np.arange(len(n)), n)
        i, j = np.divmod(np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n), n_b[group])
        pairs = [a[cut_a[group] + i].astype(np.int64) * len(self.bytes_b) + b[cut_b[group] + j]]
        times = [np.ones(len(group), np.int64)]
        for g in large:  # its distinct ids are far fewer than its tokens
            left, n_left = np.unique(a[cut_a[g] : cut_a[g + 1]], return_counts=True)
            right, n_right = np.unique(b[cut_b[g] : cut_b[g + 1]], return_counts=True)
            pairs.append((left.astype(np.int64)[:, None] * len(self.bytes_b) + right).ravel())
            times.append(np.outer(n_left, n_right).ravel())
        return np.concatenate(pairs), np.concatenate(times)


@lru_cache(maxsize=1)
def _aligner(ranked: tuple[bytes, ...], pieces: bytes) -> Aligner:
    return Aligner(list(ranked), pieces)


def _number_pairs(pairs: list[bytes], times: list[bytes]) -> dict[str, pa.Array]:
    """The texts' links as positions in a list of their distinct pairs."""
    owners = np.repeat(np.arange(len(pairs)), [len(x) // 8 for x in pairs])
    distinct, place = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
    both, inverse = np.unique(owners * max(len(distinct), 1) + place, return_inverse=True)
    owners, place = np.divmod(both, max(len(distinct), 1))
    times = np.bincount(inverse, np.frombuffer(b"".join(times), np.int64), len(both)).astype(np.int64)
    offsets = np.searchsorted(owners, np.arange(len(pairs) + 1)).astype(np.int32)
    rest = [None] * (len(pairs) - 1)
    return {
        "block": pa.array([random.getrandbits(63)] * len(pairs), pa.int64()),
        "places": pa.ListArray.from_arrays(offsets, place.astype(np.int32)),
        "place_times": pa.ListArray.from_arrays(offsets, times),
        "block_pairs": pa.array([distinct, *rest], pa.list_(pa.int64())),
        "block_docs": pa.array([np.bincount(place, minlength=len(distinct)), *rest], pa.list_(pa.int64())),
    }


def align_texts(docs: DataFrame, ranks: str | None = None, pieces: str | None = None, column: str = "text") -> DataFrame:
    """``docs`` with the alignment of a space and the text in ``column``, under two vocabularies.

    ``ranks`` is the rank file of a byte-level BPE tokenizer (A) and ``pieces`` that of a sentencepiece model which
    puts a space before each text (B); by default both come from the folder TOKENIZER_DIR.  ``n_a``, ``n_b``
    and ``n_groups`` count tokens and groups.  ``groups`` lists the ids, as in "a1,a2|b1;a3|b2,b3".  ``n_links`` counts the pairs of
    an A and a B token that share a group.  The other columns hold the links themselves, for rate_links.

    A text that is null, empty or changed by tokenizer B has zeros, no links and an empty ``groups``.
    Columns of ``docs`` with one of these names are replaced.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(pieces or os.path.join(folder, PIECES), "rb") as model:
        vocabularies = tuple(read_ranks(ranks or os.path.join(folder, RANKS))), model.read()
    sent = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        aligner = _aligner(*sent.value)
        found = [aligner.align(x or "") for x in batch.column(column).to_pylist()]
        *counts, groups, pairs, times = zip(*(x or (0, 0, 0, 0, "", b"", b"") for x in found))
        made = dict(zip(("n_a", "n_b", "n_groups", "n_links"), (pa.array(x, pa.int64()) for x in counts)))
        return made | {"groups": pa.array(groups)} | _number_pairs(pairs, times)

    return add_columns(docs, column, ALIGNED, run, SLICE_BYTES)


def _rate_links(docs: pa.Table, totals: pa.Table) -> pa.Table:
    """Add up what the corpus says about the pairs of each document of a block."""
    order = np.argsort(totals["pair"].to_numpy())  # positions count a block's pairs in ascending order
    places = docs["places"].combine_chunks()
    place, times = places.flatten().to_numpy(), docs["place_times"].combine_chunks().flatten().to_numpy()
    ends = np.r_[0, np.cumsum(np.diff(places.offsets.to_numpy()))]

    def total(values: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(values[order][place] * times)][ends])

    docs = docs.drop_columns(["block", "places", "place_times"])
    best = totals["best"].to_numpy().astype(np.int64)
    return docs.append_column("n_best", pa.array(total(best))).append_column("count_sum", pa.array(total(totals["n_docs"].to_numpy())))


def rate_links(aligned: DataFrame, pieces_size: int) -> DataFrame:
    """Rate every document's links by how many documents of ``aligned`` hold the same pair of ids.

    ``aligned`` is what align_texts returns, with any columns but those of the links changed; these are left out of the
    result.  ``pieces_size`` is the size of vocabulary B.  ``count_sum`` adds up the documents of each link's pair.  ``n_best``
    counts the links whose pair no other pair of their A id exceeds.  Rows that repeat a document count as documents of their own.
    """
    blocks = write_table(aligned, "aligned_texts")
    lists = blocks.where(F.col("block_pairs").isNotNull())
    held = lists.select("block", F.explode(F.arrays_zip("block_pairs", "block_docs")).alias("x"))
    held = held.select("block", F.col("x.block_pairs").alias("pair"), F.col("x.block_docs").alias("n_docs"))
    # An A id has at most as many pairs as vocabulary B has ids.
    of_one_id = Window.partitionBy(F.expr(f"pair div {pieces_size}"))
    totals = held.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    totals = totals.withColumn("best", F.col("n_docs") == F.max("n_docs").over(of_one_id))
    answers = held.select(F.col("block").alias("asked_by"), "pair").join(totals, "pair")
    docs = blocks.drop("block_pairs", "block_docs")
    kept = [f for f in docs.schema if f.name not in ("block", "places", "place_times")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return docs.groupBy("block").cogroup(answers.groupBy("asked_by")).applyInArrow(_rate_links, schema)


def pieces_size(pieces: str | None = None) -> int:
    """How many ids a sentencepiece model has."""
    path = pieces or os.path.join(os.environ.get("TOKENIZER_DIR", ""), PIECES)
    return SentencePieceProcessor(model_file=path).get_piece_size()
