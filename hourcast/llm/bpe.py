"""Byte-level BPE through sentencepiece, from a vocabulary of merge ranks.

The vocabulary is written as a sentencepiece BPE model: every byte becomes one
character, every token a piece whose score is its negative rank, and normalisation is
switched off.  Merging the best-scored pair first is then the same as merging the pair
of lowest rank.  Texts are split by the vocabulary's pattern and each piece is
encoded by itself; decoding looks the ids up and turns characters back into bytes.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from hourcast.llm.batches import add_columns

# The pattern that the vocabulary was built with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

REMEMBERED = 400_000
GROUP = 32
# Bytes 0 to 255 become the characters from here on; none of them is a space, a control or sentencepiece's own mark.
FIRST_CHARACTER = 0x100
TO_CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}

NORMAL, UNKNOWN = 1, 2
BPE = 2


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a vocabulary file, "base64 rank" on each line, in the order of their ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _message(number: int, content: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(content)) + content


def _integer(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose ids are the ranks of ``tokens``; one id more stands for unknown."""

    def piece(text: str, score: float, kind: int) -> bytes:
        return _message(1, _message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _integer(3, kind))

    pieces = [piece(_characters(token), -rank, NORMAL) for rank, token in enumerate(tokens)]
    trainer = _integer(3, BPE) + _integer(4, len(tokens) + 1)
    normalizer = _message(1, b"identity") + b"".join(_integer(option, 0) for option in (3, 4, 5))
    return b"".join(pieces) + piece("<unk>", 0, UNKNOWN) + _message(2, trainer) + _message(3, normalizer)


def _characters(data: bytes) -> str:
    return data.decode("latin-1").translate(TO_CHARACTERS)


class Codec:
    """Pre-tokens and their ids (little-endian 32-bit), each encoded once, and the way back."""

    def __init__(self, tokens: list[bytes]):
        self.known: dict[str, bytes] = {}
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.split = regex.compile(PATTERN).findall
        # Python's own engine is twice as fast; on ASCII text these classes are the same.
        ascii_pattern = PATTERN.replace(r"\s\p{L}\p{N}", r"\sA-Za-z0-9").replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]")
        self.split_ascii = re.compile(ascii_pattern).findall
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(x) for x in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: list[str]) -> list[bytes]:
        """The texts' ids, packed."""
        return [ids for i in range(0, len(texts), GROUP) for ids in self._encode_group(texts[i : i + GROUP])]

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        known = self.known
        if len(known) >= REMEMBERED:
            known.clear()
        split = [self.split_ascii(x) if x.isascii() else self.split(x) for x in texts]
        new = [x for x in set(chain.from_iterable(split)) if x not in known]
        pieces = [_characters(x.encode("utf-8", "replace")) for x in new]
        for text, ids in zip(new, self.pieces.encode(pieces, num_threads=1)):
            known[text] = struct.pack(f"<{len(ids)}i", *ids)
        return [b"".join(map(known.__getitem__, x)) for x in split]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ``ids``, and where each id's bytes end."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shifts = self.starts[ids] - (ends - lengths)
        return self.bytes[np.repeat(shifts, lengths) + np.arange(ends[-1] if len(ends) else 0)], ends


@lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...]) -> Codec:
    return Codec(list(tokens))


def default_vocabulary() -> str:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_texts(docs: DataFrame, vocabulary: str | None = None, column: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the token ids (array<int>) of the whole text in ``column``.

    ``vocabulary`` is read where this is called and sent to the tasks.  Null counts as an empty
    text, which has no ids.  Special tokens in a text are ordinary text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(vocabulary or default_vocabulary())))

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        codec = _codec(sent.value)
        parts = codec.encode([x or "" for x in batch.column(column).to_pylist()])
        offsets = np.cumsum([0, *(len(x) // 4 for x in parts)]).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(parts), "<i4"))}

    return add_columns(docs, column, "ids array<int>", run)


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that ``ids`` stand for; null ids give no bytes."""
    sent = encoded.sparkSession.sparkContext.broadcast(tuple(read_ranks(vocabulary or default_vocabulary())))

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        codec = _codec(sent.value)
        column = batch.column("ids")
        text, ends = codec.decode(column.flatten().to_numpy(zero_copy_only=False))
        counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        offsets = np.r_[0, ends][np.r_[0, np.cumsum(counts)]].astype(np.int32)
        return {"decoded": pa.BinaryArray.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(offsets), pa.py_buffer(text)])}

    return add_columns(encoded, "ids", "decoded binary", run)
