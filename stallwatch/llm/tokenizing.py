"""Tokenize text with a `tokenizers` file, caching the token ids of each distinct word per Python worker."""

import json
import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stallwatch.llm import arrays

# Each chunk is matched against the entire word cache, so chunks are larger here than elsewhere.
CHUNK_BYTES = 1 << 23
# Word cache capacity per worker (about 100 MB). The limit only affects performance.
_MOST_WORDS = 2_500_000
_MAX_WORD_BYTES = 64
# `tokenizers` uses about 100 bytes of memory per input byte in a call; this input size fits in the CPU cache.
_LIBRARY_BYTES = 1 << 10
# The per-text overhead of `tokenizers` equals the cost of several words, so words are joined with this separator.
_SEPARATOR = " |"
_JOINABLE_PATTERN = r"^[ \n][^|]*[\pL\pN\pP]$"

# Tokenizer steps that never use context across a boundary from `_mark_word_boundaries`.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`, with `end_id` appended."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._mark_ids = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        self._end_id = end_id
        self.dtype = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = (
            _mark_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        word_boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, word_boundaries).dictionary_encode()
        ids, word_offsets = arrays.flatten_bytes(
            self._looked_up(words.dictionary).take(words.indices)
        )
        id_offsets = (
            word_offsets[np.searchsorted(word_boundaries, offsets)]
            // self.dtype.itemsize
        )
        return np.insert(
            ids.view(self.dtype), id_offsets[1:], self._end_id
        ), id_offsets + np.arange(len(id_offsets))

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct words via the cache. Eviction keeps the oldest words, as they are common."""
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        new_ids = self._tokenized(new_words)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        packed_ids = pa.concat_arrays([self._ids, new_ids]).take(cache_indices)

        max_retained = (
            _MOST_WORDS
            if len(self._words) + len(new_words) <= _MOST_WORDS
            else _MOST_WORDS // 2
        )
        is_cacheable = pc.less_equal(pc.binary_length(new_words), _MAX_WORD_BYTES)
        self._words = pa.concat_arrays(
            [self._words[:max_retained], new_words.filter(is_cacheable)]
        )
        self._ids = pa.concat_arrays(
            [self._ids[:max_retained], new_ids.filter(is_cacheable)]
        )
        return packed_ids

    def _tokenized(self, words: pa.Array) -> pa.Array:
        """Return packed ids for each word, batching words that keep a word boundary on both sides of the separator."""
        words = words.cast(pa.string())
        joinable = pc.match_substring_regex(words, _JOINABLE_PATTERN).to_numpy(
            zero_copy_only=False
        )
        joinable = joinable & (self._by_word and len(self._mark_ids) == 1)
        batched_ids = self._encoded_together(words.filter(joinable))
        if len(batched_ids) != joinable.sum():
            return self._encoded_apart(words)
        indices = (
            np.where(
                joinable, np.cumsum(joinable), len(batched_ids) + np.cumsum(~joinable)
            )
            - 1
        )
        return pa.concat_arrays(
            [batched_ids, self._encoded_apart(words.filter(~joinable))]
        ).take(indices)

    def _encoded_together(self, words: pa.Array) -> pa.Array:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        lines = (
            _SEPARATOR.join([*texts[chunk], ""])
            for chunk in arrays.chunk_slices(words, _LIBRARY_BYTES)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, lines)), self.dtype)
        is_separator = np.isin(ids, self._mark_ids)
        return arrays.to_binary_array(
            ids[~is_separator], np.append(0, np.cumsum(~is_separator)[is_separator])
        )

    def _encoded_apart(self, words: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.array(self._ids_of(word), self.dtype).tobytes()
                for word in words.to_pylist()
            ],
            pa.binary(),
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that gets the current Python worker's encoder.

    The tokenizer file, a vocabulary of a few megabytes, is read on the driver. Workers reuse broadcast values
    across tasks, so the encoder's word cache is reused as well.
    """
    state_bc = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        state = state_bc.value
        if "encoder" not in state:
            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            state["encoder"] = Encoder(state["definition"], end_id)
        return state["encoder"]

    return get_encoder


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark spaces and line feeds known to follow a visible character, and periods and commas that follow a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    if len(data) > 3:
        byte, prev_byte = data[3:], data[2:-1]
        # In UTF-8, all non-ASCII whitespace has a lead byte of C2 or E1 to E3.
        after_visible = (
            (prev_byte > ord(" "))
            & (data[1:-2] != 0xC2)
            & ((data[:-3] < 0xE1) | (data[:-3] > 0xE3))
        )
        after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
        is_boundary[3:-1] = ((byte == ord(" ")) | (byte == ord("\n"))) & after_visible
        is_boundary[3:-1] |= ((byte == ord(".")) | (byte == ord(","))) & after_letter
    return is_boundary


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether per-word encoding is known to match whole-text encoding. If not, texts are encoded whole."""

    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            definition[section].get(sequence_key, [definition[section]])
            if definition.get(section)
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and any(matches_any(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not definition["model"].get("dropout")
        and not any(
            set(token["content"]) & set(" \n.,") or token["rstrip"]
            for token in definition["added_tokens"]
        )
    )
