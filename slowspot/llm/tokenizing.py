"""Tokenizer loading and text encoding, with a per-worker cache to avoid re-encoding words."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from slowspot.llm.arrays import lengths_to_offsets, from_binary, to_list_array, whole

# A common pre-tokenizer pattern: matches contractions, words, digits and symbols, not whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Tokenizer pipeline steps that are known to process each word independently.
_KEEP_WORDS = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_SPLITS_WITHOUT_SPACES = [
    _KEEP_WORDS,
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
]
_SPLIT_BEFORE_SPACES = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Possible second-to-last bytes of a non-ASCII whitespace character in UTF-8.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

_WORD_BATCH_SIZE = 2_000
_MEMO_BYTES = 64 * 2**20

EncodeWords = Callable[[list[str]], pa.ListArray]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` JSON file, serialized to executors in task closures."""

    content: str

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a local file. Relative names resolve in ``folder`` (default ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        return cls(path.read_text(encoding="utf-8"))

    def settings(self) -> dict:
        """Return the parsed tokenizer configuration."""
        return json.loads(self.content)

    def version_digest(self) -> str:
        """Return a hash of the file contents and the ``tokenizers`` library version."""
        return hashlib.sha256(
            f"{tokenizers.__version__}\n{self.content}".encode()
        ).hexdigest()

    def load(self) -> tokenizers.Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = tokenizers.Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def is_wordwise(self) -> bool:
        """Return whether encoding word by word, keeping leading whitespace, gives the same ids."""
        split = self._wordwise_split()
        return (
            split in _SPLITS_WITHOUT_SPACES
            or _SPLIT_BEFORE_SPACES.items() <= split.items()
        )

    def ignores_spacing(self) -> bool:
        """Return whether ids are independent of the kind and amount of whitespace between words."""
        return self._wordwise_split() in _SPLITS_WITHOUT_SPACES

    def _wordwise_split(self) -> dict:
        """Return the first pre-tokenizer, or ``{}`` if a prior step may cross word boundaries."""
        settings = self.settings()
        normalizers = _get_pipeline_steps(settings.get("normalizer"), "normalizers")
        if any(step not in _WORDWISE_NORMALIZERS for step in normalizers) or any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in settings.get("added_tokens", [])
        ):
            return {}
        return next(
            iter(_get_pipeline_steps(settings.get("pre_tokenizer"), "pretokenizers")),
            {},
        )


class TextEncoder:
    """Encodes text columns, caching the token ids of previously seen words.

    If the tokenizer is not ``wordwise``, each text is passed to ``encode_words`` as a single word.
    """

    def __init__(self, encode_words: EncodeWords, wordwise: bool):
        self._encode_words = encode_words
        self._wordwise = wordwise
        self._memo = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        data, text_offsets = from_binary(texts)
        is_boundary = (
            _word_ends(data) if self._wordwise else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1,
            pa.py_buffer(word_offsets.astype(np.int32)),
            pa.py_buffer(data),
        )
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = ids_by_word.offsets.take(
            np.searchsorted(word_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(token_offsets, ids_by_word.values)

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._memo["word"], unique_words)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(indices.is_valid())
        misses = np.setdiff1d(np.arange(len(unique_words)), hits, assume_unique=True)
        batches = (
            misses[i : i + _WORD_BATCH_SIZE]
            for i in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        encoded = [
            self._encode_words(unique_words.take(batch).to_pylist())
            for batch in batches
        ]
        ids = whole(pa.chunked_array([*cached_ids.chunks, *encoded], cached_ids.type))
        entries = pa.table(
            {"word": unique_words, "ids": ids.take(np.argsort(np.append(hits, misses)))}
        )
        if self._memo.nbytes > _MEMO_BYTES:
            self._memo = entries
        elif len(misses):
            self._memo = pa.concat_tables([self._memo, entries.take(misses)])
        return whole(entries["ids"])


def cache_per_worker(
    spark: SparkSession, build: Callable[[], Any]
) -> Callable[[], Any]:
    """Return a getter for tasks that calls ``build`` once per Python worker and caches the result.

    Workers retain broadcast values across tasks, so an empty broadcast list serves as the cache.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Any:
        if not cache.value:
            cache.value.append(build())
        return cache.value[0]

    return get_or_create


def library_encoder_factory(file: TokenizerFile) -> Callable[[], TextEncoder]:
    """Return a task-side factory for a ``tokenizers``-based encoder that adds no special tokens."""
    wordwise = file.is_wordwise()

    def create_encoder() -> TextEncoder:
        tokenizer = file.load()

        def encode_words(words: list[str]) -> pa.ListArray:
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(words)
            )
            return to_list_array(
                np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
            )

        return TextEncoder(encode_words, wordwise)

    return create_encoder


def _get_pipeline_steps(config: dict | None, sequence_key: str) -> list[dict]:
    return config.get(sequence_key, [config]) if config else []


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are guaranteed to follow non-whitespace."""
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_end[1:] & (data >= 0x80)) + 1
    is_end[after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]] = (
        False
    )
    return is_end
