"""Encode texts as token ids using a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file."""

import hashlib
import json
import os
import string
from functools import cached_property
from importlib import import_module, metadata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmlake.llm.arrays import Ragged
from firmlake.llm.tasks import slice_text_batches

# Recommended input batch size, large enough that most words repeat within a batch.
ENCODING_BYTES = 4 * 1024 * 1024
# A worker clears its cache once the cached words and their token ids exceed this size.
MEMO_BYTES = 64 * 1024 * 1024

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# Keep calls small: the library needs a few hundred bytes of memory per input byte.
_CALL_BYTES = 64 * 1024
_RUN_WORDS = 100

# Normalizer and pre-tokenizer steps of two common tokenizer types that encode words independently.
_BYTE_LEVEL = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_SPACE_DROPPING = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# Possible leading bytes of Unicode whitespace characters in UTF-8.
_SPACE_STARTS = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_WORD_ENDS = "\n,."


class TextEncoder:
    """Produces the library's token ids, without added special tokens, truncation or padding.

    If the tokenizer config guarantees that no token spans two words, texts are split into words and
    only those missing from this worker's cache are encoded. Other tokenizers receive whole texts.
    """

    def __init__(self, path: str):
        if Path(path).suffix not in _LIBRARIES:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file")
        self._library = _LIBRARIES[Path(path).suffix]
        self._file = Path(path).read_bytes()
        self._forget()

        config = json.loads(self._file) if self._library == "tokenizers" else {}
        steps = _flatten_steps(config.get("normalizer")) + _flatten_steps(
            config.get("pre_tokenizer")
        )
        added_tokens = config.get("added_tokens", [])
        self.by_word = steps in (_BYTE_LEVEL, _SPACE_DROPPING) and all(
            map(_is_within_word, added_tokens)
        )
        self.ignores_spacing = self.by_word and steps == _SPACE_DROPPING
        self._no_word_starts = _SPACE_STARTS + bytes(
            t["content"].encode()[0] for t in added_tokens
        )

    @property
    def version(self) -> str:
        """A digest of the tokenizer file and the library version."""
        library_version = f"{self._library} {metadata.version(self._library)}\n"
        return hashlib.sha256(library_version.encode() + self._file).hexdigest()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if not self.by_word:
            return self._call_library(texts)
        text_bytes = Ragged.of_bytes(texts)
        boundaries = self._cuts(text_bytes)
        words = Ragged(text_bytes.values, boundaries).to_bytes().dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _cuts(self, texts: Ragged) -> np.ndarray:
        """Return split offsets: text boundaries, spaces before words, punctuation after letters."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = ~_byte_membership_mask(
            data.take(spaces + 1), self._no_word_starts
        )
        for delimiter in _WORD_ENDS:
            preceding = np.flatnonzero(data[1:] == ord(delimiter))
            is_boundary[preceding + 1] = _byte_membership_mask(
                data.take(preceding), string.ascii_letters.encode()
            )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = Ragged.of(np.empty(0, np.int32), [])

    def _recall(self, words: pa.Array) -> Ragged:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.values.nbytes > MEMO_BYTES:
            self._forget()
        # The extra slot is a sentinel for cached words that were not requested.
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[pc.index_in(self._words, words).fill_null(len(words))] = (
            np.arange(len(self._words))
        )
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = Ragged.joined([self._ids, self._encode_words(words.take(misses))])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        # Arrow would otherwise retain the memory of every earlier copy of the word cache.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices[:-1])

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words, concatenating them to halve the cost when tokens preserve every byte."""
        if not self.ignores_spacing and len(words):
            word_bytes = Ragged.of_bytes(words)
            boundaries = self._cuts(
                Ragged(word_bytes.values, word_bytes.offsets[[0, -1]])
            )
            joinable = np.isin(word_bytes.offsets, boundaries)
            joinable[::_RUN_WORDS] = joinable[-1] = False
            ids = self._call_library(
                Ragged(word_bytes.values, word_bytes.offsets[~joinable]).to_bytes()
            ).values
            token_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
            if token_offsets[-1] == len(word_bytes.values):
                return Ragged(ids, np.searchsorted(token_offsets, word_bytes.offsets))
        return self._call_library(words)

    def _call_library(self, texts: pa.Array) -> Ragged:
        encoded_batches = [Ragged.of(np.empty(0, np.int32), [])]
        for batch in slice_text_batches(
            [pa.record_batch({"text": texts.cast(pa.string())})], _CALL_BYTES
        ):
            ids = self._encode_strings(batch["text"].to_pylist())
            flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
            encoded_batches.append(Ragged.of(flat_ids, list(map(len, ids))))
        return Ragged.joined(encoded_batches)

    def _encode_strings(self, texts: list[str]) -> list[list[int]]:
        if self._library == "sentencepiece":
            return self._model.encode(texts, num_threads=1)
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._model.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(int)

    @cached_property
    def _model(self):
        library = import_module(self._library)
        if self._library == "sentencepiece":
            return library.SentencePieceProcessor(model_proto=self._file)
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = library.Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _byte_membership_mask(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members)).take(data)


def _flatten_steps(config: dict | None) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer, dropping ``trim_offsets`` as it doesn't affect ids."""
    steps = (
        config.get("normalizers", config.get("pretokenizers", [config]))
        if config
        else []
    )
    return [
        {name: step[name] for name in step.keys() - {"trim_offsets"}} for step in steps
    ]


def _is_within_word(token: dict) -> bool:
    context_dependent = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not context_dependent and set(token["content"]).isdisjoint(
        string.whitespace + _WORD_ENDS
    )
