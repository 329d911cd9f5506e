"""Lossless tokenizers: tokens reproduce the input byte for byte, so each maps to a byte range.

Both implementations encode text exactly as given. They add no prefix space or special tokens, and
treat special token strings as ordinary text. Each stores only the size-limited contents of its
tokenizer file and lazily builds everything else once per worker.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidebook.guards import InputError
from tidebook.llm.batches import as_bytes, to_binary_array, byte_offsets
from tidebook.llm.pieces import (
    NON_PRINTABLE_BYTES,
    MAX_TOKENIZER_BYTES,
    PieceCache,
    PieceEncoder,
    read_tokenizer,
)

SPACE_MARKER = "▁"

# Contains whitespace, a ligature and a rare character, which a normalizing model would change.
_PROBE_TEXT = "a  b\t\nﬁ \U000e01ef "


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level BPE tokenizer backed by the ``tokenizers`` library."""

    definition: str

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        vocab = {
            id_: text
            for text, id_ in json.loads(self.definition)["model"]["vocab"].items()
        }
        texts = (
            vocab.get(id_, "").translate(NON_PRINTABLE_BYTES)
            for id_ in range(max(vocab) + 1)
        )
        return pa.array(
            [text.encode("latin-1", "replace") for text in texts], pa.large_binary()
        )

    @cached_property
    def encode(self) -> PieceCache:
        tokenize = Tokenizer.from_str(self.definition).model.tokenize
        config = json.loads(self.definition) | {"added_tokens": []}
        return PieceEncoder(config, lambda word: [token.id for token in tokenize(word)])


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A SentencePiece model with byte fallback and without normalization."""

    model: bytes

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

        def decode_token(id_: int) -> bytes:
            piece = self._processor.id_to_piece(id_)
            if self._processor.is_byte(id_):
                return bytes.fromhex(piece[3:5])
            return piece.replace(SPACE_MARKER, " ").encode()

        return pa.array(
            map(decode_token, range(len(self._processor))), pa.large_binary()
        )

    @cached_property
    def encode(self) -> PieceCache:
        """A caching encoder that splits text only between bytes never adjacent within a token."""
        can_split = np.zeros((256, 256), bool)
        can_split[:, [byte for byte in range(128) if not chr(byte).isalnum()]] = True
        for token in self.spellings.to_pylist():
            can_split[list(token[:-1]), list(token[1:])] = False
        # The model prepends a space to its input. Isolate that space with a sentinel character
        # that never merges with others, then drop the prefix tokens.
        mergeable = set(
            b"".join(token for token in self.spellings.to_pylist() if len(token) > 1)
        )
        sentinel = chr(min(set(range(1, 128)) - mergeable))
        encode = self._processor.encode
        offset = len(encode(sentinel))
        return PieceCache(
            partial(_cut, can_split), lambda piece: encode(sentinel + piece)[offset:]
        )

    def is_lossless(self) -> bool:
        tokens = self.spellings.take(self._processor.encode(_PROBE_TEXT))
        return b"".join(tokens.to_pylist()).removeprefix(b" ") == _PROBE_TEXT.encode()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)


LosslessTokenizer = ByteLevelTokenizer | SentencePieceTokenizer


def read_lossless_tokenizer(path: str) -> LosslessTokenizer:
    """Load a ``.json`` file as a byte-level BPE tokenizer, or any other file as SentencePiece."""
    if path.endswith(".json"):
        return ByteLevelTokenizer(read_tokenizer(path))
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise InputError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    model = Path(path).read_bytes()
    if not SentencePieceTokenizer(model).is_lossless():
        raise InputError(f"{path} normalizes its input or has no byte fallback")
    return SentencePieceTokenizer(model)


def _cut(can_split: np.ndarray, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts and return the pieces with each text's offset into them, plus the end offset."""
    buffer = b"".join(as_bytes(texts))
    text_offsets = byte_offsets(texts)
    data = np.frombuffer(buffer, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(buffer, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )
