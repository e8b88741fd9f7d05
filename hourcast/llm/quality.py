"""Text quality by compression: is a text shorter with a dictionary of good text or of bad text?

Two zstandard dictionaries are trained, on texts labelled good and bad.  A text is
compressed with both, in windows, and the difference of the two sizes over the
text's length is its evidence; how much the better dictionary leaves of
it tells endless repetition from prose.  A logistic curve fitted on other
labelled texts turns both into the probability that the text is good.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from hourcast.llm.batches import add_columns, bytes_of
from hourcast.llm.labelled import Sample, fit_logistic, labelled_sample, sigmoid

WINDOW = 1024
DICTIONARY_BYTES = 32768
LEVEL = 3


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    own = zstandard.ZstdCompressionDict(dictionary)
    own.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=own, level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def _windows(text: bytes) -> list[bytes]:
    return [text[i : i + WINDOW] for i in range(0, len(text), WINDOW)]


def _train(texts: list[bytes]) -> bytes:
    windows = [w for x in texts for w in _windows(x) if len(w) >= 8]
    step = max(1, len(windows) // 4000)
    return zstandard.train_dictionary(DICTIONARY_BYTES, windows[::step]).as_bytes()


class QualityModel:
    """Two dictionaries and a calibration; small enough to travel with every task."""

    def __init__(self, good: bytes, bad: bytes, curve: np.ndarray):
        self.good, self.bad, self.curve = good, bad, curve

    @classmethod
    def fit(cls, sample: Sample) -> QualityModel:
        """Learn from a sample; without enough texts of both classes the score is the share of good ones."""
        first, second = sample.halves()
        try:
            model = cls(_train(first.of(1)), _train(first.of(0)), np.zeros(4))
        except (zstandard.ZstdError, ValueError):
            share = np.average(sample.labels, weights=sample.weights) if len(sample.texts) else 0.5
            return cls(b"", b"", np.array([np.log((share + 1e-3) / (1 - share + 1e-3)), 0, 0, 0]))
        model.curve = fit_logistic(np.array([model.evidence(x) for x in second.texts]), second.labels, second.weights)
        return model

    def evidence(self, text: bytes) -> tuple[float, float, float]:
        if not self.good:
            return 0.0, 0.0, 0.0
        good, bad = _compressor(self.good), _compressor(self.bad)
        sizes = np.array([(len(good.compress(w)), len(bad.compress(w))) for w in _windows(text)] or [(0, 0)]).sum(axis=0)
        difference = float(sizes[1] - sizes[0]) / (len(text) + 64)
        kept = float(sizes.min()) / (len(text) + 64)
        return max(difference, 0.0), min(difference, 0.0), max(0.0, 0.3 - kept) * len(text) / (len(text) + 256)

    def score(self, texts: list[bytes]) -> np.ndarray:
        evidence = np.array([self.evidence(x) for x in texts]).reshape(-1, 3)
        return sigmoid(self.curve[0] + evidence @ self.curve[1:])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """A model of ``labels.quality`` (1 good, 0 bad), from at most ``per_class`` labelled texts of each class."""
    return QualityModel.fit(labelled_sample(docs, labels, "quality", {0: per_class, 1: per_class}))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``: the probability that the whole text is good.

    Only ``text`` is looked at.  Null counts as empty; an empty text shows no evidence
    and gets the score that the curve has there.
    """

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"score": pa.array(model.score(bytes_of(batch.column("text"))), pa.float64())}

    return add_columns(docs, "text", "score double", run)
