"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word before it,
how often it occurs at all, and the same for every word.  The mixture depends on how
frequent the word before is, and expectation-maximisation learns it from counts from
which the word at hand is deleted.

Neither the counts nor the documents fit in one place.  Documents are read in blocks.  A
block asks once for each distinct word and word pair that it holds; the questions are
shuffled by ranges of hashes, each range adds up its counts and answers every block, and
the answers meet the block again.  So a word costs the same however frequent it is, and
what moves is a few bytes for each distinct pair of a block.  Most pairs occur in one block
only; the answers leave them out, as the block knows their counts.  Once a block has its
answers, only two counts for each of its tokens are kept, for learning the mixture and scoring.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.batches import bytes_of, slices
from hourcast.sources.storage import write_table

BLOCK_BYTES = 8 << 20
RANGE_KEYS = 1_000_000
FREQUENT_WORDS = 1 << 15
FREQUENT_BLOCKS = 16
BUCKETS = 32
STEPS = 8  # of a factor of two, to which probabilities are rounded while the mixture is learned
# No word contains white space, so this stands for the end of a text, and for what precedes its first word.
END = b"\n"

BLOCK_SCHEMA = "doc_ids array<long>, held_out binary, lengths binary, words binary, tokens binary, n_keys long, n_learned long"
QUESTION_SCHEMA = "block long, range_no long, keys binary, counts binary"
ANSWER_SCHEMA = "block long, range_no long, differs binary, totals binary, n_words long"
COUNTED_SCHEMA = "doc_ids array<long>, held_out binary, lengths binary, words_seen binary, pairs_seen binary, n_words long"
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def pack(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def squeeze(values: np.ndarray) -> bytes:
    """The packed values compressed, after their number."""
    return len(values).to_bytes(8, "little") + pa.compress(pack(values), "zstd", asbytes=True)


def unsqueeze(data: bytes, kind: str) -> np.ndarray:
    size = int.from_bytes(data[:8], "little") * np.dtype(kind).itemsize
    return unpack(pa.decompress(memoryview(data)[8:], size, "zstd", asbytes=True), kind)


def in_learning_part(doc_id: int | None, folds: int, held_out: int) -> bool:
    """Whether a document may be learned from: crc32 of its id as text, modulo ``folds``, isn't ``held_out``."""
    return doc_id is not None and zlib.crc32(b"%d" % doc_id) % folds != held_out


def _read_blocks(batches: Iterator[pa.RecordBatch], folds: int, held_out: int) -> Iterator[pa.RecordBatch]:
    """Documents as numbers: each block lists its distinct words' hashes, and each text as positions in that list."""

    def finish() -> pa.RecordBatch:
        tokens = np.concatenate(texts)
        lengths = np.array([len(x) for x in texts], "<i4")
        held = np.array([not in_learning_part(x, folds, held_out) for x in ids])
        words = np.array([xxhash.xxh3_64_intdigest(w) | 1 << 63 | 1 for w in numbers], "<u8")
        row = {
            "doc_ids": pa.array([ids], pa.list_(pa.int64())),
            "held_out": [held.tobytes()],
            "lengths": [squeeze(lengths)],
            "words": [squeeze(words)],
            "tokens": [squeeze(tokens)],
            "n_keys": pa.array([len(words) + len(tokens)], pa.int64()),
            "n_learned": pa.array([int(lengths[~held].sum())], pa.int64()),
        }
        return pa.RecordBatch.from_pydict(row)

    def start() -> tuple[list, list, defaultdict]:
        fresh: defaultdict[bytes, int] = defaultdict()
        fresh.default_factory = fresh.__len__
        fresh[END]  # position 0
        return [], [], fresh

    ids, texts, numbers = start()
    size = 0
    for batch in batches:
        for part in slices(batch, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), bytes_of(part.column("text"))):
                ids.append(doc_id)
                texts.append(np.array([*map(numbers.__getitem__, text.lower().split()), 0], "<i4"))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield finish()
                    (ids, texts, numbers), size = start(), 0
    if ids:
        yield finish()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's most frequent words."""
    for batch in batches:
        for words, tokens in zip(batch["words"].to_pylist(), batch["tokens"].to_pylist()):
            counts = np.bincount(unsqueeze(tokens, "<i4"))
            most = np.argsort(-counts, kind="stable")[:FREQUENT_WORDS]
            yield pa.RecordBatch.from_pydict({"word": unsqueeze(words, "<u8")[most].view("<i8"), "n": counts[most]})


def _frequent_words(blocks: DataFrame) -> np.ndarray:
    """Hashes of words that are frequent in a few blocks, sorted.

    Pairs of two such words have short keys, which take less room.  So the choice of words changes no count and no score.
    """
    some = [r.block for r in blocks.select("block").orderBy(F.xxhash64("block")).limit(FREQUENT_BLOCKS).collect()]
    counted = blocks.where(F.col("block").isin(some)).select("words", "tokens").mapInArrow(_count_words, "word long, n long")
    most = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    return np.sort(np.array([r.word for r in most], "<i8").view("<u8"))


class Block:
    """One block with the keys of its words and word pairs.

    Odd keys are words, even ones word pairs.  Keys are hashes with the highest bit set, but for a pair of two
    frequent words: its key is made of their places in the list of these, and its highest and lowest bits are zero.
    """

    def __init__(self, row: dict, frequent: np.ndarray):
        self.ids = row["doc_ids"]
        self.held_out = np.frombuffer(row["held_out"], bool)
        self.lengths = unsqueeze(row["lengths"], "<i4")
        self.words = unsqueeze(row["words"], "<u8")
        self.tokens = unsqueeze(row["tokens"], "<i4")
        before = np.roll(self.tokens, 1)  # every text ends with position 0, which also precedes the next one
        pairs = (self.words[before] * np.uint64(0x9E3779B97F4A7C15)) ^ self.words[self.tokens]
        pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        pairs = (pairs ^ (pairs >> np.uint64(32))) & ~np.uint64(1) | np.uint64(1 << 63)
        known, place = np.isin(self.words, frequent), np.searchsorted(frequent, self.words).astype("<u8")
        both = known[before] & known[self.tokens]
        short = place[before[both]] * np.uint64(FREQUENT_WORDS) + place[self.tokens[both]]
        # An odd factor spreads the numbers evenly and keeps them distinct.
        pairs[both] = short * np.uint64(0x9E3779B1) % np.uint64(FREQUENT_WORDS**2) << np.uint64(33)
        self.keys, self.place = np.unique(np.r_[self.words, pairs], return_inverse=True)
        self.learned = np.repeat(~self.held_out, self.lengths)

    def counts(self) -> np.ndarray:
        """How often each key occurs in the texts to learn from."""
        words = np.bincount(self.tokens[self.learned], minlength=len(self.words))
        return np.bincount(self.place, np.r_[words, self.learned], len(self.keys)).astype("<u4")

    def ranges(self, n: int) -> np.ndarray:
        """Where each of ``n`` equal ranges of hashes begins in the sorted keys, and the end."""
        bounds = np.array([(i << 64) // n for i in range(n)], np.uint64)
        return np.r_[np.searchsorted(self.keys, bounds), len(self.keys)]

    def look_up(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token the totals of the word and of the pair that it ends."""
        words, pairs = np.split(totals[self.place], [len(self.words)])
        return words[self.tokens], pairs


class Counted:
    """The texts of one block, of which only the counts of their words and word pairs are left."""

    def __init__(self, row: dict):
        self.ids = row["doc_ids"]
        self.held_out = np.frombuffer(row["held_out"], bool)
        self.lengths = unsqueeze(row["lengths"], "<i4")
        self.word = unsqueeze(row["words_seen"], "<i8")
        self.pair = unsqueeze(row["pairs_seen"], "<i8")
        self.before = np.roll(self.word, 1)  # the block's last token is an end, which also precedes its first one


def _ask(n_ranges: int, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row, frequent)
                counts, at = block.counts(), block.ranges(n_ranges)
                parts = [(k, a, b) for k, (a, b) in enumerate(zip(at, at[1:])) if b > a]
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([row["block"]] * len(parts), pa.int64()),
                        "range_no": pa.array([k for k, _, _ in parts], pa.int64()),
                        "keys": [squeeze(np.diff(block.keys[a:b], prepend=np.uint64(0))) for _, a, b in parts],
                        "counts": [squeeze(counts[a:b]) for _, a, b in parts],
                    }
                )

    return run


def _answer(questions: pa.Table) -> pa.Table:
    """Add up one range's counts and give every block the totals of its keys."""
    keys = [np.cumsum(unsqueeze(x, "<u8"), dtype=np.uint64) for x in questions["keys"].to_pylist()]
    counts = np.concatenate([unsqueeze(x, "<u4") for x in questions["counts"].to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts, len(distinct))
    n_words = int(((distinct & np.uint64(1) == 1) & (totals > 0)).sum())
    blocks = questions["block"].to_numpy()
    ends = np.cumsum([len(x) for x in keys])
    both = zip(np.split(totals[place].astype("<i8"), ends[:-1]), np.split(counts, ends[:-1]))
    new = [(np.packbits(total != own).tobytes(), squeeze(total[total != own])) for total, own in both]
    return pa.table(
        {
            "block": questions["block"],
            "range_no": questions["range_no"],
            "differs": [x for x, _ in new],
            "totals": [x for _, x in new],
            "n_words": np.where(blocks == blocks.min(), n_words, 0),  # told to one block, so that all blocks' sum is right
        }
    )


def _attach(n_ranges: int, frequent: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What is left of a block once the totals of all its keys are known."""

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(blocks.to_pylist()[0], frequent)
        totals, at = block.counts().astype("<i8"), block.ranges(n_ranges)
        for batch in answers.to_batches():
            for k, differs, new in zip(*(batch.column(c).to_pylist() for c in ("range_no", "differs", "totals"))):
                own = totals[at[k] : at[k + 1]]
                own[np.unpackbits(np.frombuffer(differs, np.uint8), count=len(own)).view(bool)] = unsqueeze(new, "<i8")
        word, pair = block.look_up(totals)
        kept = blocks.select(["doc_ids", "held_out", "lengths"])
        kept = kept.append_column("words_seen", [[squeeze(word)]]).append_column("pairs_seen", [[squeeze(pair)]])
        return kept.append_column("n_words", pa.array([sum(answers["n_words"].to_pylist())], pa.int64()))

    return run


def _each_block(function: Callable[[Counted], dict[str, np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Call ``function`` with one counted block after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(function(Counted(batch.slice(i, 1).to_pylist()[0])))

    return run


def _bucket(before: np.ndarray) -> np.ndarray:
    """0 for a word that isn't known, then one for each doubling of its count."""
    return np.minimum(np.ceil(np.log2(before + 1)).astype(int), BUCKETS - 1)


class Mixture:
    """Weights of the pair, word and uniform estimates for each bucket of the preceding word's count."""

    def __init__(self, n_tokens: int, n_words: int, weights: np.ndarray):
        self.n_tokens, self.n_words, self.weights = n_tokens, n_words, weights

    def probability(self, before: np.ndarray, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        estimates = pair / np.maximum(before, 1), word / max(self.n_tokens, 1), 1 / (self.n_words + 1)
        return sum(w * p for w, p in zip(self.weights[_bucket(before)].T, estimates))

    @classmethod
    def learn(cls, n_tokens: int, n_words: int, rows: list[tuple[int, int, int, int]]) -> Mixture:
        """Expectation-maximisation over (bucket, rounded pair estimate, rounded word estimate, tokens)."""
        weights = np.tile([0.3, 0.6, 0.1], (BUCKETS, 1))
        weights[0] = [0, 0.8, 0.2]
        data = np.array(rows, float).reshape(-1, 4)
        for bucket in np.unique(data[:, 0]).astype(int):
            own = data[data[:, 0] == bucket]
            pair, word = (np.where(own[:, i] < 0, 0, 2.0 ** (-own[:, i] / STEPS)) for i in (1, 2))
            estimates = np.c_[pair, word, np.full(len(own), 1 / (n_words + 1))]
            for _ in range(100):
                shares = estimates * weights[bucket]
                shares /= shares.sum(axis=1, keepdims=True)
                # One token's worth of the starting mixture keeps every weight that may be needed above zero.
                weights[bucket] = own[:, 3] @ shares + (weights[bucket] + 0.01 * (weights[bucket] > 0))
                weights[bucket] /= weights[bucket].sum()
        return cls(n_tokens, n_words, weights)


def _rounded(p: np.ndarray) -> np.ndarray:
    """-STEPS * log2(p), rounded; -1 for zero."""
    return np.where(p > 0, np.round(-STEPS * np.log2(np.maximum(p, 1e-300))), -1).astype(np.int64)


def _deleted_counts(n_tokens: int) -> Callable[[Counted], dict[str, np.ndarray]]:
    """How many tokens to learn from have which estimates once they are deleted from the counts themselves."""

    def run(block: Counted) -> dict[str, np.ndarray]:
        learned = np.repeat(~block.held_out, block.lengths)
        before, pair, word = (x[learned] - 1 for x in (block.before, block.pair, block.word))
        # The three values in one number: 63 doublings at most, in STEPS each, so ten bits hold a rounded estimate.
        packed = _bucket(before) << 20
        packed |= (_rounded(pair / np.maximum(before, 1)) + 1) << 10
        packed |= _rounded(word / max(n_tokens - 1, 1)) + 1
        distinct, counts = np.unique(packed, return_counts=True)
        return {"bucket": distinct >> 20, "pair": (distinct >> 10 & 1023) - 1, "word": (distinct & 1023) - 1, "n": counts.astype(np.int64)}

    return run


def _scores(mixture: Mixture) -> Callable[[Counted], dict[str, np.ndarray]]:
    def run(block: Counted) -> dict[str, np.ndarray]:
        starts = np.cumsum(block.lengths) - block.lengths
        base = np.log10((block.word + 1) / (mixture.n_tokens + mixture.n_words + 1))
        score = np.log10(mixture.probability(block.before, block.pair, block.word))
        return {
            "doc_id": pa.array(block.ids, pa.int64()),
            "held_out": pa.array(block.held_out),
            "n_tokens": block.lengths.astype(np.int64),
            "n_known": np.add.reduceat((block.word > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(score, starts),
        }

    return run


def score_texts(docs: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Learn a model from part of ``docs`` and give every document's log10 probability.

    Documents whose crc32(doc_id as text) modulo ``folds`` is ``held_out``, and those without a doc_id, are
    scored but not learned from.  A text's tokens are its words with A-Z lowered, then an end, so a
    null or empty text has one token.  The result has doc_id, held_out, n_tokens, n_known (tokens seen in learning),
    train_tokens (all that were learned from), base_score (words by themselves, one added to every count) and score.
    Rows that repeat a doc_id each count and are each scored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    blocks = rows.mapInArrow(lambda batches: _read_blocks(batches, folds, held_out), BLOCK_SCHEMA)
    blocks = write_table(blocks.withColumn("block", F.monotonically_increasing_id()), "text_blocks")
    size = blocks.agg(F.sum("n_keys").alias("keys"), F.sum("n_learned").alias("tokens")).first()
    n_ranges = max(1, math.ceil((size["keys"] or 0) / RANGE_KEYS))
    n_tokens = size["tokens"] or 0
    frequent = _frequent_words(blocks)
    questions = blocks.mapInArrow(_ask(n_ranges, frequent), QUESTION_SCHEMA)
    answers = questions.groupBy("range_no").applyInArrow(_answer, ANSWER_SCHEMA)
    met = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    counted = write_table(met.applyInArrow(_attach(n_ranges, frequent), COUNTED_SCHEMA), "counted_texts")  # read twice, shuffled once
    n_words = counted.agg(F.sum("n_words")).first()[0] or 0
    deleted = counted.mapInArrow(_each_block(_deleted_counts(n_tokens)), "bucket long, pair long, word long, n long")
    seen = deleted.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).collect()  # bounded by the rounding
    mixture = Mixture.learn(n_tokens, n_words, [tuple(r) for r in seen])
    scored = counted.mapInArrow(_each_block(_scores(mixture)), SCORE_SCHEMA)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
