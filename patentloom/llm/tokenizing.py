"""A common interface to pretrained tokenizers: batch encoding, and the bytes of each token id.

Neither tokenizer type lets a token span a word and the following space. Texts are therefore split at
those boundaries into *pieces*, and only a batch's distinct pieces are tokenized: about a third of its bytes.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from patentloom.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)

_SPACE_MARKER = "▁"
_PIECES_PER_CALL = 64


class Pieces(NamedTuple):
    """Space-prefixed texts, split before spaces. Text ``t`` is ``distinct[used[first[t]:first[t + 1]]]``.

    ``closed`` flags the distinct pieces that can be followed by another without changing the tokens of either.
    """

    distinct: pa.Array
    closed: np.ndarray
    used: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Pieces:
        """Split texts into dictionary-encoded pieces. Null and empty texts have no pieces."""
        texts = texts.cast(pa.binary())
        data, offsets = flatten_bytes(
            pc.if_else(
                pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
            )
        )
        spaces = np.flatnonzero(data == 32)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_follows_word(data, spaces)]] = True
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        encoded = pieces.dictionary_encode()
        piece_bytes, piece_offsets = flatten_bytes(encoded.dictionary)
        can_concat = _follows_word(piece_bytes, piece_offsets[1:])
        return cls(
            encoded.dictionary,
            can_concat,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )


def _follows_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether the character before each position is in a UTF-8 range that contains no whitespace."""
    last, second, third = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    in_three_byte_range = (third == 0xE0) | ((third >= 0xE4) & (third <= 0xED))
    return (
        ((last > 0x20) & (last < 0x7F))
        | ((second >= 0xC3) & (second <= 0xDF))
        | in_three_byte_range
    )


class Tokenizer(ABC):
    """Base tokenizer, where ``tokens`` maps each token id to its bytes. The model file is needed only on the driver."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.binary())
        self.lengths = pc.binary_length(self.tokens).to_numpy()

    def encode(self, pieces: Pieces) -> pa.ListArray:
        """Return each text's token ids, without special tokens, or null if they do not decode to the space-prefixed text."""
        encoded = self._encode_pieces(pieces.distinct, pieces.closed).take(pieces.used)
        offsets = encoded.offsets.to_numpy()
        round_trip_failed = segment_sums(np.diff(offsets) == 0, pieces.first)
        return pa.ListArray.from_arrays(
            offsets[pieces.first], encoded.values, mask=pa.array(round_trip_failed)
        )

    @abstractmethod
    def _call(self, prefixed_texts: list[str]) -> list[list[int]]:
        """Encode space-prefixed texts with the underlying library."""

    def _encode_pieces(self, pieces: pa.Array, can_concat: np.ndarray) -> pa.ListArray:
        """Return each piece's token ids, empty if they do not round-trip. Pieces are encoded in concatenated chunks."""
        is_chunk_start = np.append(True, ~can_concat) | (
            np.arange(len(pieces), -1, -1) % _PIECES_PER_CALL == 0
        )
        boundaries = np.flatnonzero(is_chunk_start)
        chunks = pc.binary_join(to_list_array(pieces, boundaries), b"")
        encoded = pa.array(
            self._call(chunks.cast(pa.string()).to_pylist()), pa.list_(pa.int32())
        )
        round_trips = pc.equal(
            pc.binary_join(
                to_list_array(self.tokens.take(encoded.values), encoded.offsets), b""
            ),
            chunks,
        )

        ids = encoded.filter(round_trips).flatten()
        is_valid = np.repeat(np.asarray(round_trips), np.diff(boundaries))
        piece_offsets = lengths_to_offsets(
            pc.binary_length(pieces).to_numpy() * is_valid
        )
        result = to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.lengths[ids.to_numpy()]), piece_offsets
            ),
        )
        needs_retry = ~is_valid & ~(is_chunk_start[:-1] & is_chunk_start[1:])
        if not needs_retry.any():
            return result
        retried = self._encode_pieces(
            pieces.filter(needs_retry), np.zeros(needs_retry.sum(), bool)
        )
        indices = np.where(
            needs_retry,
            len(pieces) + np.cumsum(needs_retry) - 1,
            np.arange(len(pieces)),
        )
        return pa.concat_arrays([result, retried]).take(indices)


class ByteLevelTokenizer(Tokenizer):
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self._model = tokenizers.Tokenizer.from_str(config_json)

        # Printable Latin-1 characters map to their own byte; code points from U+0100 map to the remaining bytes.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        vocab = (
            self._model.id_to_token(token_id) or ""
            for token_id in range(self._model.get_vocab_size())
        )
        super().__init__(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in vocab
            ]
        )

    def _call(self, prefixed_texts: list[str]) -> list[list[int]]:
        # Default to a single thread, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model.encode_special_tokens = True
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                prefixed_texts, add_special_tokens=False
            )
        ]


class SentencePieceTokenizer(Tokenizer):
    """A SentencePiece model that adds the leading space itself."""

    def __init__(self, path: str | Path):
        self._model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        vocab = self._model.id_to_piece(list(range(len(self._model))))
        if any(
            re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", token) for token in vocab
        ):
            raise ValueError(f"{path} has pieces that span words")

        def token_to_bytes(token_id: int, token: str) -> bytes:
            is_byte = self._model.is_byte(token_id)
            return (
                bytes.fromhex(token[3:5])
                if is_byte
                else token.replace(_SPACE_MARKER, " ").encode()
            )

        super().__init__(
            [token_to_bytes(token_id, token) for token_id, token in enumerate(vocab)]
        )

    def _call(self, prefixed_texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in prefixed_texts], num_threads=1)
