"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text yields the same two tokens. Each prefix of a word therefore
has exactly one possible last token: the one that ends there and is compatible with the last token
of the preceding prefix. An Aho-Corasick automaton finds the tokens ending at each position, a
forward pass records the last token of every prefix, and backtracking from the end recovers the ids.
Running time is linear in the word length.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tidebook.guards import InputError
from tidebook.llm.batches import (
    to_list_array,
    decode_utf8,
    lengths_to_offsets,
    rebatch_by_bytes,
)
from tidebook.llm.frames import select_id_and_text
from tidebook.llm.pieces import (
    BATCH_BYTES,
    NON_PRINTABLE_BYTES,
    ID_TYPE,
    PieceEncoder,
    read_tokenizer,
)
from tidebook.workers import prepare_workers

PAIR_CACHE_SIZE = 1 << 18

# The byte-level alphabet has no space character, so a space is a safe end-of-word marker.
_WORD_END = " "


class WordEncoder:
    """Encodes a single byte-level word using a vocabulary and its ranked merges."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str
    ) -> None:
        self._end = _WORD_END if suffix else ""
        self._ranks: dict[tuple[int, int], int] = {}
        # Token id -> (merge rank, left id, right id). Base tokens have rank -1.
        self._origins: dict[int, tuple[int, int, int]] = {}
        token_texts = {}
        for token, token_id in vocabulary.items():
            if token[1:] in ("", suffix):
                token_texts[token_id] = token[0] + (self._end if token[1:] else "")
                self._origins[token_id] = (-1, token_id, token_id)

        for rank, (first, second) in enumerate(merges):
            left = vocabulary[first]
            right = vocabulary[second]
            token = vocabulary[first + second]
            if token in self._origins or not {left, right} <= self._origins.keys():
                raise InputError("each merge must make a new token of two earlier ones")
            # Skip unreachable tokens: those whose own text does not encode back to them.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]
            self._ranks[left, right] = rank
            self._origins[token] = (rank, left, right)

        self._automaton = ahocorasick.Automaton()
        for token, token_text in token_texts.items():
            self._automaton.add_word(token_text, (token, len(token_text)))
        self._automaton.make_automaton()
        self._compatible: dict[int, bool] = {}

    def encode(self, word: str) -> list[int]:
        # For the prefix ending at index i: its last token, and the end index of the previous token.
        last_tokens: list[int] = []
        backpointers: list[int] = []
        cache, next_end = self._compatible, 0
        for end, (token, length) in self._automaton.iter(word + self._end):
            if end != next_end:
                continue
            if length <= end:
                is_compatible = cache.get(
                    pair_key := last_tokens[end - length] << 32 | token
                )
                if is_compatible is None:
                    if len(cache) >= PAIR_CACHE_SIZE:
                        cache.clear()
                    is_compatible = cache[pair_key] = self._stay_apart(
                        last_tokens[end - length], token
                    )
                if not is_compatible:
                    continue
            last_tokens.append(token)
            backpointers.append(end - length)
            next_end += 1

        ids, end = [], next_end - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end = backpointers[end]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges in reverse order, checking that no cross-boundary merge applies first.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_edge = self._origins[left]
            right_rank, right_edge, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_edge
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                rank_limit, right = right_rank + 1, right_edge
            else:
                return True
        return False


class BpeCodec:
    """Encodes and decodes batches according to a tokenizer file, without adding special tokens.

    Uses the file's normalizer and pre-tokenizer. Lookup tables are built lazily, so only the
    tokenizer definition is serialized to the executors.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._definition = read_tokenizer(tokenizer_file)
        config = json.loads(self._definition)
        self._has_decoder = config["decoder"] is not None
        model = config["model"]
        self._suffix = model.get("end_of_word_suffix") or ""
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        if (
            model.get("continuing_subword_prefix")
            or model.get("ignore_merges")
            or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
            or not all(
                {byte, byte + self._suffix} <= model["vocab"].keys()
                for byte in alphabet
            )
        ):
            raise InputError(
                f"{tokenizer_file} is not a plain BPE model over all 256 bytes"
            )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._encoder(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of ids to text. If the file has no decoder, join the tokens with spaces."""
        token_ids, token_bytes = self._spellings
        tokens = token_bytes.take(pc.index_in(ids.flatten(), token_ids))
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = to_list_array(tokens.drop_null(), offsets)
        if self._has_decoder:
            return pa.array(decode_utf8(pc.binary_join(token_lists, b"")), pa.string())
        return pc.binary_join(token_lists, b" ").cast(pa.string())

    @cached_property
    def _encoder(self) -> PieceEncoder:
        config = json.loads(self._definition)
        model = config["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return PieceEncoder(
            config, WordEncoder(model["vocab"], merges, self._suffix).encode
        )

    @cached_property
    def _spellings(self) -> tuple[pa.Array, pa.Array]:
        """Parallel arrays of all token ids and their decoded bytes."""
        vocabulary = json.loads(self._definition)["model"]["vocab"]
        bytes_by_id = {
            token_id: (
                token.translate(NON_PRINTABLE_BYTES).encode("latin-1")
                if self._has_decoder and token not in self._added
                else token.encode()
            )
            for token, token_id in (vocabulary | self._added).items()
        }
        return pa.array(bytes_by_id.keys(), pa.int32()), pa.array(
            bytes_by_id.values(), pa.binary()
        )


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, ``n_tokens`` and ``ids``.

    No shuffle is needed. Null text is treated as empty and produces no tokens. Duplicate rows and
    null document ids are kept. Special tokens in the text are encoded as their ids.
    """
    return _map_encodings(
        docs, tokenizer_file, "ids array<int>", lambda codec, ids: {"ids": ids}
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids``, including special tokens, into a new ``decoded`` column.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    prepare_workers(encoded.sparkSession)
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(
        BpeCodec(tokenizer_file)
    )

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return encoded.withColumn("decoded", decode_ids(F.col("ids").cast("array<int>")))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""

    def build_columns(codec: BpeCodec, ids: pa.ListArray) -> dict[str, pa.Array]:
        return {"ids": ids, "decoded": codec.decode(ids)}

    return _map_encodings(
        docs, tokenizer_file, "ids array<int>, decoded string", build_columns
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass.

    Columns: ``doc_id``, ``n_tokens``, ``packed_ids`` (little-endian 32-bit) and ``decoded``.
    """

    def build_columns(codec: BpeCodec, ids: pa.ListArray) -> dict[str, pa.Array]:
        packed = [row.values.to_numpy().astype(ID_TYPE).tobytes() for row in ids]
        return {
            "packed_ids": pa.array(packed, pa.binary()),
            "decoded": codec.decode(ids),
        }

    return _map_encodings(
        docs, tokenizer_file, "packed_ids binary, decoded string", build_columns
    )


def _map_encodings(
    docs: DataFrame,
    tokenizer_file: str,
    schema: str,
    build_columns: Callable[[BpeCodec, pa.ListArray], dict[str, pa.Array]],
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(BpeCodec(tokenizer_file))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            ids = broadcast_codec.value.encode(batch["text"])
            token_counts = pc.list_value_length(ids).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_counts,
                    **build_columns(broadcast_codec.value, ids),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        encode_batches, f"doc_id long, n_tokens long, {schema}"
    )
