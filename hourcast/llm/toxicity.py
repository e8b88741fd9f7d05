"""Toxic text by compression distance between two zstandard dictionaries.

Abuse is a matter of single words in otherwise ordinary text, so the windows are
words.  One dictionary is trained on ordinary text.  The other goes on with what toxic
texts repeat and ordinary ones don't, each piece in the frame that windows get: a
window that it holds whole is then a single match.  A window that gets shorter
with the second one resembles toxic text; its length and both compressed lengths choose
a cell of a table that says how much likelier such windows are in toxic texts.  The
strongest windows of a text then give its score through a logistic curve.  Table and
curve are calibrated on labelled texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hourcast.llm.batches import add_columns, bytes_of
from hourcast.llm.labelled import Sample, fit_logistic, labelled_sample, sigmoid

ORDINARY_BYTES = 8192
TOXIC_BYTES = 16384
SAMPLE_WINDOW = 256
# The frame of a window.  Both dictionaries hold it; the match finder doesn't look for matches in the
# last bytes of its input, so the end of the frame keeps the word clear of them.
HEAD, TAIL = b"\n#### ", b" ####\n\n12"
REMEMBERED = 1_000_000

Cell = tuple[int, int, int]


class Windows:
    """Compresses words with both dictionaries and remembers the outcome."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.compressors = [self._compressor(ordinary), self._compressor(toxic)]
        self.known: dict[bytes, Cell] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            6,
            window_log=15,
            hash_log=14,
            chain_log=14,
            search_log=7,
            min_match=4,
            strategy=zstandard.STRATEGY_BTLAZY2,
            write_checksum=False,
            write_content_size=False,
            write_dict_id=False,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=own, compression_params=settings)

    def cell(self, word: bytes) -> Cell:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            ordinary, toxic = (len(x.compress(HEAD + word + TAIL)) for x in self.compressors)
            found = self.known[word] = min(len(word), 24), max(-3, min(ordinary - toxic, 15)), min(toxic, 24)
        return found

    def cells(self, text: bytes) -> list[Cell]:
        return [self.cell(x) for x in set(text.lower().split())]


@lru_cache(maxsize=2)
def _windows(ordinary: bytes, toxic: bytes) -> Windows:
    """Kept from task to task in a Python worker that Spark uses again."""
    return Windows(ordinary, toxic)


def _repeated_in_toxic(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """Words that many toxic texts share and ordinary ones hardly have, the most frequent last."""
    inside, outside = (Counter(w for x in texts for w in set(x.lower().split())) for texts in (toxic, ordinary))
    ratio = (len(ordinary) + 1) / (len(toxic) + 1)
    own = [w for w, n in inside.items() if n >= 4 and n * ratio > 20 * (outside[w] + 0.5)]
    return b"".join(HEAD + w + TAIL for w in sorted(own, key=lambda w: (inside[w], w)))[-TOXIC_BYTES:]


class ToxicityModel:
    """Two dictionaries, the table of cells and the curve."""

    def __init__(self, ordinary: bytes, toxic: bytes, table: dict[Cell, float], curve: np.ndarray):
        self.ordinary, self.toxic, self.table, self.curve = ordinary, toxic, table, curve

    @classmethod
    def fit(cls, sample: Sample) -> ToxicityModel:
        """Learn from a sample; without enough texts of both classes the score is the share of toxic ones."""
        first, second = sample.halves()
        ordinary = [x.lower() for x in first.of(0)]
        pieces = [x[i : i + SAMPLE_WINDOW] for x in ordinary for i in range(0, len(x), SAMPLE_WINDOW)]
        try:
            base = zstandard.train_dictionary(ORDINARY_BYTES, pieces[:: max(1, len(pieces) // 12_000)]).as_bytes()
            toxic = base + _repeated_in_toxic(first.of(1), ordinary) + HEAD + TAIL
            if not second.of(1) or not second.of(0):
                raise ValueError("one class only")
        except (zstandard.ZstdError, ValueError):
            share = np.average(sample.labels, weights=sample.weights) if len(sample.texts) else 0.5
            return cls(b"", b"", {}, np.r_[np.log((share + 1e-3) / (1 - share + 1e-3)), np.zeros(5)])
        model = cls(base + HEAD + TAIL, toxic, {}, np.zeros(6))
        cells = [_windows(model.ordinary, model.toxic).cells(x) for x in second.texts]
        counts: list[Counter[Cell]] = [Counter(), Counter()]
        for own, label in zip(cells, second.labels):
            counts[int(label)].update(own)
        clean, dirty = (x.total() + 1 for x in counts)
        model.table = {
            c: float(np.log((counts[1][c] + 0.02) / dirty * clean / (counts[0][c] + 0.5))) for c in set().union(*counts)
        }
        # An empty text is ordinary by definition; it holds the curve's end where labelled texts are rare.
        evidence = np.array([model.evidence(x) for x in [*cells, []]])
        weights = np.r_[second.weights, 0.05 * second.weights.sum()]
        model.curve = fit_logistic(evidence, np.r_[second.labels, 0], weights)
        return model

    def evidence(self, cells: list[Cell]) -> tuple[float, ...]:
        found = sorted((self.table.get(c, 0.0) for c in cells), reverse=True)
        size = float(np.log1p(len(cells)))
        return *(found + [0.0] * 3)[:3], size, sum(x for x in found if x > 1) / (1 + size)

    def score(self, texts: list[bytes]) -> np.ndarray:
        if self.toxic:
            windows = _windows(self.ordinary, self.toxic)
            evidence = np.array([self.evidence(windows.cells(x)) for x in texts]).reshape(-1, 5)
        else:
            evidence = np.zeros((len(texts), 5))
        return sigmoid(self.curve[0] + evidence @ self.curve[1:])


def fit_toxicity(docs: DataFrame, labels: DataFrame, ordinary: int = 6000, toxic: int = 3000) -> ToxicityModel:
    """A model of ``labels.toxic`` (1 toxic, 0 not), from at most so many labelled texts of either class."""
    return ToxicityModel.fit(labelled_sample(docs, labels, "toxic", {0: ordinary, 1: toxic}))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``: the probability that the whole text is toxic.

    Only ``text`` is looked at, all of it.  Null counts as empty; an empty text has no
    window and gets the score that the curve has there.
    """

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"score": pa.array(model.score(bytes_of(batch.column("text"))), pa.float64())}

    return add_columns(docs, "text", "score double", run)
