"""Tokenize each distinct word once instead of every time it occurs.

A byte-level BPE tokenizer never merges across word boundaries. Texts are therefore split into
pieces at those boundaries, the pieces are deduplicated and encoded, and each text's token ids are
gathered from its pieces. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidebook.guards import InputError
from tidebook.llm.batches import (
    as_bytes,
    to_list_array,
    decode_utf8,
    lengths_to_offsets,
)

TextSplitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

ID_TYPE = np.dtype("<i4")
ID_LIST_TYPE = pa.list_(pa.int32())

MAX_TOKENIZER_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
CACHED_PIECES = 1 << 20
MAX_CACHED_PIECE_LENGTH = 48

_MAX_CHUNKS = 256
_SPACES, _STOPS = b" \t\n\r", b".,;:!?"

# Bytes that map to themselves in the byte-level alphabet; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
_BYTE_TO_CODEPOINT = {
    byte: codepoint for codepoint, byte in NON_PRINTABLE_BYTES.items()
}
_ALPHABET = "".join(chr(_BYTE_TO_CODEPOINT.get(byte, byte)) for byte in range(256))

# Normalizers and pre-tokenizers for which splitting into pieces is known to preserve the output.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_PRE_TOKENIZERS = [
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
]


def _build_suffix_mask(characters: Iterable[str]) -> np.ndarray:
    """Build a ``[second last, last]`` mask of the byte pairs that can end these characters."""
    mask = np.zeros((256, 256), bool)
    for *leading, last in map(str.encode, characters):
        mask[leading[-1] if leading else slice(None), last] = True
    return mask


_WHITESPACE_SUFFIX_MASK = _build_suffix_mask(
    filter(str.isspace, map(chr, range(0x3001)))
)
# A letter must still end in a letter when lowercased, which excludes the dotted capital I.
_LATIN_LETTERS = "".join(
    char for char in map(chr, range(0x250)) if char.lower().isalpha()
)
_LATIN_LETTER_SUFFIXES = _build_suffix_mask(_LATIN_LETTERS)
_PLAIN_WORD_PATTERN = f" ?[{_LATIN_LETTERS}]+"
_DELIMITER_CLASSES = bytes(
    (byte in _SPACES) + 2 * (byte in _STOPS) for byte in range(256)
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError("set TOKENIZER_DIR to the folder of tokenizer files")
    return os.path.join(folder, name)


def read_tokenizer(path: str) -> str:
    """Read a byte-level BPE tokenizer's JSON, checking it can be broadcast and run per piece."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise InputError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    config = json.loads(definition)
    is_supported = (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and all(
            step in _NORMALIZERS
            for step in _component_steps(config["normalizer"], "normalizers")
        )
        and _component_steps(config["pre_tokenizer"], "pretokenizers")
        in _PRE_TOKENIZERS
        and all(map(_is_single_piece_token, config["added_tokens"]))
    )
    if not is_supported:
        raise InputError(
            f"{path} is not a byte-level BPE tokenizer that splits at word ends"
        )
    return definition


def cut_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of pieces and per-text offsets, including the end offset.

    A piece starts at ASCII whitespace not preceded by whitespace, and at a punctuation mark in
    ``_STOPS`` that follows a Latin letter.
    """
    joined = b"".join(as_bytes(texts))
    data = np.frombuffer(joined, np.uint8)
    classes = np.frombuffer(joined.translate(_DELIMITER_CLASSES), np.uint8)
    is_start = np.append(classes > 0, True)
    positions = np.flatnonzero(is_start[:-1])
    prev_bytes = data[np.maximum(positions - 2, 0)], data[positions - 1]
    is_start[positions] = np.where(
        classes[positions] == 1,
        ~_WHITESPACE_SUFFIX_MASK[prev_bytes],
        _LATIN_LETTER_SUFFIXES[prev_bytes],
    )
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_start[text_starts] = True
    piece_offsets = np.flatnonzero(is_start)
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(joined)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_offsets) - 1, buffers)
    return pieces, np.searchsorted(piece_offsets, text_starts)


class PieceCache:
    """A caching text encoder, built from a ``splitter`` and a function that encodes one piece.

    A bounded number of pieces is cached in an Arrow table, which each call scans once against its
    own distinct pieces. Cache hits create no Python objects. Callers should pass about
    ``BATCH_BYTES`` of text per call.
    """

    def __init__(
        self, splitter: TextSplitter, encode_piece: Callable[[str], list[int]]
    ) -> None:
        self._cut = splitter
        self._encode_piece = encode_piece
        self._known = pa.schema(
            {"piece": pa.large_binary(), "ids": ID_LIST_TYPE}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        pieces, text_offsets = self._cut(texts)
        dict_encoded = pieces.dictionary_encode()
        token_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            token_ids.values, token_ids.offsets.to_numpy()[text_offsets]
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._known["piece"], distinct_pieces)
        chunks = self._known["ids"].filter(indices.is_valid()).chunks
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_pieces)), hits)
        if len(misses):
            new_pieces = distinct_pieces.take(misses)
            chunks.append(self._encode_new(new_pieces))
            self._remember(new_pieces, chunks[-1])
        order = np.argsort(np.concatenate([hits, misses]))
        return pa.chunked_array(chunks, ID_LIST_TYPE).combine_chunks().take(order)

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        ids, offsets = [], [0]
        for piece in decode_utf8(pieces):
            ids += self._encode_piece(piece)
            offsets.append(len(ids))
        return to_list_array(pa.array(ids, pa.int32()), np.array(offsets))

    def _remember(self, pieces: pa.Array, ids: pa.ListArray) -> None:
        is_short = pc.less_equal(pc.binary_length(pieces), MAX_CACHED_PIECE_LENGTH)
        new_entries = pa.table([pieces, ids], schema=self._known.schema).filter(
            is_short
        )
        cache = pa.concat_tables([self._known, new_entries])
        if len(cache) > CACHED_PIECES:
            # Keep the older half, as frequent pieces appear early; evict the rest to track drift.
            cache = cache[: CACHED_PIECES // 2]
        self._known = (
            cache.combine_chunks() if cache["ids"].num_chunks > _MAX_CHUNKS else cache
        )


class PieceEncoder(PieceCache):
    """A piece cache built from a tokenizer config and an encoder for one byte-level word."""

    def __init__(self, config: dict, encode_word: Callable[[str], list[int]]) -> None:
        super().__init__(cut_into_pieces, _make_piece_encoder(config, encode_word))


def _make_piece_encoder(
    config: dict, encode_word: Callable[[str], list[int]]
) -> Callable[[str], list[int]]:
    """Wrap ``encode_word`` with the tokenizer's added tokens, normalizer and pre-tokenizer."""
    empty_model = {**config["model"], "vocab": {}, "merges": []}
    tokenizer = Tokenizer.from_str(
        json.dumps({**config, "model": empty_model, "added_tokens": []})
    )
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    split_on_added_tokens = re.compile(
        f"({_longest_match_pattern(added_tokens)})"
    ).split

    # Fast path: the supported steps can only lowercase a plain word and strip its leading space.
    plain_added_pattern = _longest_match_pattern(
        token for token in added_tokens if re.fullmatch(_PLAIN_WORD_PATTERN, token)
    )
    is_plain_word = re.compile(
        f"(?!.*(?:{plain_added_pattern})){_PLAIN_WORD_PATTERN}"
    ).fullmatch
    lowercases = normalize("A") == "a"
    strips_space = pre_tokenize(" a")[0][0] == "a"

    def encode_piece(piece: str) -> list[int]:
        if is_plain_word(piece):
            word = piece.lower() if lowercases else piece
            word_bytes = (word.lstrip() if strips_space else word).encode()
            return encode_word(
                codecs.charmap_decode(word_bytes, "strict", _ALPHABET)[0]
            )
        ids = []
        for part in split_on_added_tokens(piece):
            if part in added_tokens:
                ids.append(added_tokens[part])
            else:
                for word, _ in pre_tokenize(normalize(part)):
                    ids += encode_word(word)
        return ids

    return encode_piece


def _longest_match_pattern(texts: Iterable[str]) -> str:
    """Build a longest-match regex for ``texts``. It never matches if ``texts`` is empty."""
    return "|".join(map(re.escape, sorted(texts, key=len, reverse=True))) or "(?!)"


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    """List a normalizer's or pre-tokenizer's steps, minus ``trim_offsets`` (no effect on ids)."""
    steps = component.get(steps_key, [component]) if component else []
    return [
        {name: step[name] for name in step.keys() - {"trim_offsets"}} for step in steps
    ]


def _is_single_piece_token(token: dict) -> bool:
    needs_context = any(
        token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return not needs_context and set(token["content"].encode()).isdisjoint(
        _SPACES + _STOPS
    )
