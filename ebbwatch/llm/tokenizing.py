"""Encode texts as token IDs using the vocabulary file of a public tokenizer."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ebbwatch.llm.texts import TextWorker, map_texts

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Token IDs are serialized as packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_CACHE_BYTES = 64 << 20
_EMPTY_BINARY_ARRAY = pa.array([], pa.binary())


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file, shipped to executors so they need no local copy."""

    library: str
    content: bytes

    @classmethod
    def load(
        cls, filename: str = DEFAULT_VOCABULARY, directory: str | None = None
    ) -> Vocabulary:
        """Read a ``.json`` or ``.model`` file from ``directory``, by default ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{filename} is neither a .json nor a .model vocabulary")
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    def version(self) -> str:
        """Return a digest of the file contents and the tokenizer library version."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def ignores_spacing(self) -> bool:
        """Return whether whitespace only separates words, so its type and amount do not matter."""
        return self.library == "tokenizers" and _is_whitespace_insensitive(
            self._tokenizer()
        )

    def encoder(self) -> TextWorker:
        """Return a batch encoder that applies no special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [
                _ids_to_bytes(processor.encode(_decode_utf8(text))) for text in texts
            ]
        tokenizer = self._tokenizer()
        if _is_whitespace_insensitive(tokenizer):
            return _CachedWordEncoder(tokenizer)
        return lambda texts: [_ids_to_bytes(_ids(tokenizer, text)) for text in texts]

    def map_ids(
        self,
        text: Column | str,
        func: Callable[[bytes], object],
        return_type: str,
        is_compressed: bool = False,
    ) -> Column:
        """Encode each text and apply ``func`` to its token IDs; see :func:`map_texts`."""
        # A Python worker keeps its copy of a broadcast across tasks, so this caches the encoder.
        encoder_cache = SparkSession.active().sparkContext.broadcast([])

        def create_worker() -> TextWorker:
            if not encoder_cache.value:
                encoder_cache.value.append(self.encoder())
            (encode,) = encoder_cache.value
            return lambda texts: [func(ids) for ids in encode(texts)]

        return map_texts(text, create_worker, return_type, is_compressed)

    def _tokenizer(self) -> Tokenizer:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _CachedWordEncoder:
    """Encodes each distinct word once and concatenates the cached IDs for each text.

    For whitespace-insensitive tokenizers this gives the same IDs as encoding the whole text and
    is several times faster.
    """

    _DIVIDER = b"\x01"
    _WORDS_PER_CALL = 256

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._divider_ids = _ids(tokenizer, self._DIVIDER)
        self._words = self._ids = _EMPTY_BINARY_ARRAY

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        """Return the token IDs of each word, encoding and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words = self._ids = _EMPTY_BINARY_ARRAY
        input_indices = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )

        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = batched(misses.to_numpy(zero_copy_only=False), self._WORDS_PER_CALL)
        encoded = pa.array(
            chain.from_iterable(map(self._encode_each, batches)), pa.binary()
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, encoded])
        return self._ids.take(cache_indices)

    def _encode_each(self, words: tuple[bytes, ...]) -> list[bytes]:
        """Encode delimited words in one call, or one by one if the delimiter's ID is ambiguous."""
        ids = np.array(
            _ids(self._tokenizer, (b" %b " % self._DIVIDER).join(words)), TOKEN_ID_DTYPE
        )
        delimiter_indices = np.flatnonzero(np.isin(ids, self._divider_ids)).tolist()
        if len(self._divider_ids) != 1 or len(delimiter_indices) != len(words) - 1:
            return [_ids_to_bytes(_ids(self._tokenizer, word)) for word in words]
        id_bytes = ids.tobytes()
        itemsize = TOKEN_ID_DTYPE.itemsize
        spans = pairwise([-1, *delimiter_indices, len(ids)])
        return [
            id_bytes[(delimiter_idx + 1) * itemsize : end * itemsize]
            for delimiter_idx, end in spans
        ]


def _is_whitespace_insensitive(tokenizer: Tokenizer) -> bool:
    sample = b" It's\ta  probe,\r\n\n42 words\x0b!\x0c? "
    per_word_ids = [token for word in sample.split() for token in _ids(tokenizer, word)]
    return _ids(tokenizer, sample) == per_word_ids


def _ids(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode_batch_fast([_decode_utf8(text)], add_special_tokens=False)[
        0
    ].ids


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")


def _ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()
