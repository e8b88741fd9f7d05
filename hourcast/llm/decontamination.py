"""Find benchmark passages in documents, also with small changes.

A passage is any stretch of a benchmark item that has the given length.  If it occurs in a
document with at most k edits, the two share at least a certain number of q-grams (each
edit spoils at most q of them; short passages have shorter ones), and these lie on diagonals at most k apart.  So
the q-grams that a document shares with an item are gathered in overlapping bands of
diagonals; every stretch of the item that holds enough of a band's q-grams is looked at,
and an alignment within the band decides.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.batches import make_rows
from hourcast.sources.storage import write_table
from hourcast.sources.tables import bounded_broadcast

Q = 12
SHORTEST = 12
FILTER_BITS = 22
MAX_ITEMS_BYTES = 64 << 20

# Code points 0-127 with A-Z lowered and white space made a space.
FOLD = np.arange(128, dtype=np.uint32)
FOLD[65:91] += 32
FOLD[9:14] = 32


def folded(text: str) -> np.ndarray:
    """The text's code points, one for one, with A-Z lowered and white space made a space."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 128, FOLD[np.minimum(codes, 127)], codes)


def grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of each run of ``q`` code points."""
    n = len(codes) - q + 1
    if n <= 0:
        return np.array([], np.uint64)
    runs, size = codes.astype(np.uint64), 1
    while 2 * size <= q:  # each run from two runs of half the length
        runs, size = _joint(runs[:-size], runs[size:]), 2 * size
    return _joint(runs[:n], runs[q - size :]) if size < q else runs


def gram_length(size: int, edits: float) -> int:
    """The length of q-grams, Q at most, of which a passage of ``size`` characters keeps one at least whatever its edits spoil."""
    return min(Q, size // (int(edits * size) + 1))


def _joint(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    h = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def without_repetition(codes: np.ndarray, most: int, step: int = 1) -> np.ndarray:
    """Positions of ``codes`` that are left when stretches repeating up to four characters are cut to about ``most``.

    Rules, indentation and the like look the same wherever one stands in them, so a stretch loses
    its middle, a multiple of ``step`` and of what it repeats.
    """
    left = np.arange(len(codes))
    # A stretch that is long enough holds one of these places and what follows it.
    near = codes[np.arange(0, len(codes) - 12, most // 2)[:, None] + np.arange(12)[None, :]] if len(codes) > most else codes[:0, None]
    for period in range(1, 5):
        if not (near[:, period:] == near[:, :-period]).all(axis=1).any():
            continue
        own = codes[left]
        same = np.r_[False, own[period:] == own[:-period], False].astype(np.int8)
        begin, end = np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1)
        spare = np.maximum(end + period - begin - most - period + 1, 0) // (period * step) * (period * step)
        if spare.any():
            cut = np.zeros(len(own) + 1, int)
            at = begin + most // 2
            np.add.at(cut, at[spare > 0], 1)
            np.add.at(cut, (at + spare)[spare > 0], -1)
            left = left[np.cumsum(cut[:-1]) == 0]
    return left


class Passages:
    """Every stretch of ``length`` characters of the benchmark items (shorter items whole), and where each q-gram occurs."""

    def __init__(self, known: list[tuple[int, np.ndarray]], length: int, edits: float, q: int):
        self.q = q
        # A stretch of ``length`` characters can't reach over both ends of what is left of a repetition.
        known = [(item, x[without_repetition(x, length)]) for item, x in known]
        self.ids = list(dict.fromkeys(item for item, _ in known))
        places = {item: i for i, item in enumerate(self.ids)}
        self.id_of = np.array([places[item] for item, _ in known], int)
        self.codes = np.concatenate([*(x for _, x in known), np.array([], np.uint32)])
        self.sizes = np.array([len(x) for _, x in known], int)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.lengths = np.minimum(self.sizes, length)
        self.budgets = (edits * self.lengths).astype(int)
        self.needed = self.lengths - q + 1 - q * self.budgets
        hashes = [grams(x, q) for _, x in known]
        every = np.concatenate([*hashes, np.array([], np.uint64)])
        order = np.argsort(every, kind="stable")
        self.hashes = every[order]
        self.item = np.repeat(np.arange(len(hashes)), [len(x) for x in hashes])[order]
        self.offset = np.concatenate([*(np.arange(len(x)) for x in hashes), np.array([], int)]).astype(int)[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes & np.uint64((1 << FILTER_BITS) - 1)] = True
        self.width = int(self.budgets.max(initial=0)) + 1
        self.reach = 4 * self.width
        self.window = int(self.lengths.max(initial=0)) + self.reach  # what an alignment sees of a text

    def regions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, starts of stretches in them and bands (their first diagonals) that share enough q-grams with the text."""
        nothing = (np.array([], int),) * 3
        hashes = grams(codes, self.q)
        at = np.flatnonzero(self.filter[hashes & np.uint64((1 << FILTER_BITS) - 1)])
        if len(at) < self.needed.min(initial=1 << 40):  # the grams of a match start at as many places
            return nothing
        first = np.searchsorted(self.hashes, hashes[at], "left")
        count = np.searchsorted(self.hashes, hashes[at], "right") - first
        at, first, count = at[count > 0], first[count > 0], count[count > 0]
        if not len(at):
            return nothing
        hits = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        shift = int(self.sizes.max()) + self.width  # keeps diagonals and bands above zero
        # Bands are two widths wide and start at every width, so any k+1 diagonals lie in one of them.
        band = (np.repeat(at, count) - self.offset[hits] + shift) // self.width
        keys = (self.item[hits].astype(np.int64) << 40) + band
        keys, offset = np.r_[keys, keys - 1], np.tile(self.offset[hits], 2)
        distinct, group, shared = np.unique(keys, return_inverse=True, return_counts=True)
        enough = (shared >= self.needed[distinct >> 40])[group]
        if not enough.any():
            return nothing
        group, offset = np.divmod(np.unique(group[enough] * shift + offset[enough]), shift)
        item, band = distinct[group] >> 40, distinct[group] & (1 << 40) - 1
        # Stretches whose first shared gram is this one start after the gram before, and early enough to hold it, but
        # late enough to hold the last of the grams that they need.
        last = np.arange(len(group)) + self.needed[item] - 1
        whole = last < len(group)
        last = np.minimum(last, len(group) - 1)
        whole &= group[last] == group
        after = np.where(np.r_[False, group[1:] == group[:-1]], np.r_[0, offset[:-1]] + 1, 0)
        low = np.maximum(after, offset[last] - (self.lengths[item] - self.q))
        high = np.minimum(offset, self.sizes[item] - self.lengths[item])
        count = np.where(whole, np.maximum(high - low + 1, 0), 0)
        start = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(item, count), start, np.repeat(band * self.width - shift, count)

    def align(self, codes: np.ndarray, items: np.ndarray, starts: np.ndarray, diagonals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The fewest edits of each stretch within its band, and where the best alignment ends."""
        reach = self.reach
        lengths = self.lengths[items]
        longest = int(lengths.max())
        place = (self.begins[items] + starts)[:, None] + np.arange(longest)[None, :]
        pattern = self.codes[np.minimum(place, len(self.codes) - 1)]
        start = diagonals + starts - self.width
        index = start[:, None] + np.arange(longest + reach)[None, :]
        text = np.where((index >= 0) & (index < len(codes)), codes[np.clip(index, 0, len(codes) - 1)], 0xFFFFFFFF)
        cost = np.zeros((len(items), reach + 1), np.int32)
        steps = np.arange(reach, dtype=np.int32)
        best = np.zeros(len(items), int)
        end = np.zeros(len(items), int)
        for i in range(longest):
            replaced = cost[:, :reach] + (text[:, i : i + reach] != pattern[:, i : i + 1])
            deleted = cost[:, 1:] + 1
            row = np.minimum(replaced, deleted)
            row = np.minimum.accumulate(row - steps, axis=1) + steps  # characters added in the text
            cost[:, :reach], cost[:, reach] = row, 1 << 20
            done = lengths == i + 1
            if done.any():
                best[done] = row[done].min(axis=1)
                end[done] = start[done] + i + 1 + row[done].argmin(axis=1)
        return best, end

    def find(self, codes: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of the text's regions that match a stretch of an item, in code points."""
        left = without_repetition(codes, 2 * self.window, self.width)
        codes = codes[left]
        items, starts, diagonals = self.regions(codes)
        if not len(items):
            return []
        # The same stretch against the same characters is aligned once.
        outside = np.full(self.window + self.width, 0xFFFFFFFF, np.uint32)
        seen = grams(np.r_[outside, codes, outside], self.window)
        places = diagonals + starts
        seen = seen[np.clip(places + self.window, 0, len(seen) - 1)]
        which = (self.begins[items] + starts).astype(np.uint64)
        _, first, same = np.unique(_joint(which, seen), return_index=True, return_inverse=True)
        edits, ends = np.zeros(len(first), int), np.zeros(len(first), int)
        for i in range(0, len(first), 4096):
            part = first[i : i + 4096]
            edits[i : i + 4096], ends[i : i + 4096] = self.align(codes, items[part], starts[part], diagonals[part])
        edits, ends = edits[same], (ends - places[first])[same] + places
        close = edits <= self.budgets[items]
        begins, ends = np.maximum(ends - self.lengths[items], 0), np.minimum(ends, len(codes))
        begins, ends = left[np.minimum(begins, len(codes) - 1)], left[ends - 1] + 1
        return self._joined(self.id_of[items[close]], begins[close], ends[close], edits[close])

    def _joined(self, of: np.ndarray, begins: np.ndarray, ends: np.ndarray, edits: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Overlapping regions of an item as one, with the most edits of any."""
        if not len(of):
            return []
        shift = of * (int(ends.max()) + 1)  # sets the items apart
        order = np.argsort(begins + shift, kind="stable")
        reached = np.maximum.accumulate((ends + shift)[order])
        first = np.flatnonzero(np.r_[True, (begins + shift)[order][1:] > reached[:-1]])
        columns = begins[order][first], np.maximum.reduceat(ends[order], first), np.maximum.reduceat(edits[order], first)
        return [(self.ids[i], *region) for i, *region in zip(of[order][first].tolist(), *(x.tolist() for x in columns))]


@lru_cache(maxsize=2)
def _passages(items: tuple[tuple[int, str], ...], length: int, edits: float) -> list[Passages]:
    """The items by the length of their q-grams; kept from task to task in a Python worker that Spark uses again."""
    groups: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item, text in items:
        codes = folded(text)
        size = min(len(codes), length)
        q = gram_length(size, edits)
        if size >= SHORTEST and q:
            groups.setdefault(q, []).append((item, codes))
    return [Passages(known, length, edits, q) for q, known in groups.items()]


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 80, edits: float = 0.05) -> DataFrame:
    """doc_id, item_id, start_at, end_at and edits of every region of ``docs`` that matches a benchmark passage.

    ``benchmark`` has item_id and text.  Every ``length`` characters in a row of an item are a
    passage, wherever they start; a shorter item is one passage.  A region matches with at most ``edits``
    times the passage's length of changed, missing or added characters; case (A-Z) and the kind of white space
    don't count.  Positions count characters from 0; where a match ends in repeated characters, its ends are exact to
    the number of edits allowed.  Passages of under 12
    characters, null and empty texts match nothing; rows that repeat a
    doc_id are each searched.  The benchmark is sent to every task, so one
    of more than 64 MB is refused.
    """
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_ITEMS_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; search it in parts of at most {MAX_ITEMS_BYTES}")
    items = docs.sparkSession.sparkContext.broadcast(tuple(sorted((tuple(r) for r in rows.collect()), key=repr)))

    def search(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        known = _passages(items.value, length, edits)
        ids, out = batch.column("doc_id").to_pylist(), []
        for doc, text in zip(ids, batch.column("text").to_pylist()):
            codes = folded(text or "")
            out.extend((doc, *x) for part in known for x in part.find(codes))
        columns = list(zip(*out)) or [()] * 5
        return {n: pa.array(c, pa.int64()) for n, c in zip(("doc_id", "item_id", "start_at", "end_at", "edits"), columns)}

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return make_rows(own, "text", "doc_id long, item_id long, start_at long, end_at long, edits long", search)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 80, edits: float = 0.05) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows without a doc_id stay."""
    found = find_passages(docs, benchmark, length, edits).select("doc_id").where("doc_id IS NOT NULL").distinct()
    found = write_table(found, "contaminated")  # counted, then joined; the documents are shuffled only if it is large
    return docs.join(bounded_broadcast(found), "doc_id", "left_anti")
