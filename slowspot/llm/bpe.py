"""Byte-pair encoding with a priority queue of merge ranks, and decoding by concatenation.

This module implements merging and decoding. Normalization and pre-tokenization are delegated to the
components configured in the tokenizer file, because the result depends on their Unicode tables.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    iter_with_memory_release,
)
from slowspot.llm.corpus import drop_null_ids, texts
from slowspot.llm.tokenizing import TextEncoder, TokenizerFile, cache_per_worker
from slowspot.sources.datasets import spread

_PIECE_CACHE_SIZE = 80_000
_DECODE_BATCH_SIZE = 256
_REMOVED = -1

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode_documents(
    docs: DataFrame, tokenizer: TokenizerFile, decode: bool = False
) -> DataFrame:
    """Encode each row as ``(doc_id, ids)``. With ``decode``, add the round-trip text as ``decoded``.

    No special tokens are added, but any that appear literally in a text are mapped to their ids.
    Null and empty texts produce no ids. Unsupported tokenizer options raise ``ValueError``.

    Long texts are not truncated, other columns are ignored, and empty input produces no rows.
    Duplicate input rows produce duplicate output rows.
    """
    _check_supported(tokenizer.settings())
    is_wordwise = tokenizer.is_wordwise()

    def build_codec() -> tuple[TextEncoder, Decoder | None]:
        settings = tokenizer.settings()
        encoder = TextEncoder(WordEncoder(settings).encode_words, is_wordwise)
        return encoder, Decoder(settings) if decode else None

    get_codec = cache_per_worker(docs.sparkSession, build_codec)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = get_codec()
        for batch in iter_with_memory_release(batches):
            encoded = batch.select(["doc_id"]).append_column(
                "ids", encoder.encode(batch["text"])
            )
            yield from decoder.with_texts(encoded) if decoder else [encoded]

    schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
    return texts(spread(docs)).drop("text_key").mapInArrow(encode_batches, schema)


def decode_documents(encoded_docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, decoded)``, keeping special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    _check_supported(tokenizer.settings())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(tokenizer.settings())
        for batch in iter_with_memory_release(batches):
            yield from (
                chunk.drop_columns("ids") for chunk in decoder.with_texts(batch)
            )

    ids = F.coalesce(F.array_compact("ids"), F.array()).alias("ids")
    input_df = drop_null_ids(encoded_docs).select(F.col("doc_id").cast("long"), ids)
    return input_df.mapInArrow(decode_batches, "doc_id long, decoded string")


class Merges:
    """The ranked BPE merge rules of a vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str] | str]):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self._rules)
        }

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols until no rule applies, lowest rank first and leftmost on ties.

        Symbols are stored in a doubly linked list, and mergeable pairs in a heap. A merge leaves
        stale heap entries for its former neighbors, which are skipped when popped.
        """
        rules, get_rank = self._rules, self._ranks.get
        ranks = map(get_rank, zip(symbols, symbols[1:]))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapify(heap)
        # A single sentinel terminates both ends of the list, since index -1 also points to it.
        symbols = [*symbols, _REMOVED]
        next_links = list(range(1, len(symbols) + 1))
        prev_links = list(range(-1, len(symbols)))
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = rules[rank]
            if symbols[pos] != left or symbols[right_pos := next_links[pos]] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _REMOVED
            next_links[pos] = next_pos = next_links[right_pos]
            prev_links[next_pos], prev_pos = pos, prev_links[pos]
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _REMOVED]


class WordEncoder:
    """Encodes words via special token matching, normalization, pre-tokenization and BPE merges."""

    def __init__(self, settings: dict):
        model = settings["model"]
        base_settings = settings | {"model": model | {"vocab": {}, "merges": []}}
        base_tokenizer = TokenizerFile(
            json.dumps(base_settings | {"added_tokens": []})
        ).load()
        self._normalizer = base_tokenizer.normalizer
        self._splitter = base_tokenizer.pre_tokenizer
        self._special = _added_tokens(settings)
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split
        self._piece_ids = _build_piece_encoder(model)

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word."""
        return pa.array(list(map(self._encode_word, words)), pa.list_(pa.int32()))

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for segment in self._around_special(word):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            normalized = (
                self._normalizer.normalize_str(segment) if self._normalizer else segment
            )
            for piece, _ in self._splitter.pre_tokenize_str(normalized):
                ids += self._piece_ids(piece)
        return ids


class Decoder:
    """Decodes ids by joining tokens: as bytes for a byte-level decoder, otherwise with spaces."""

    def __init__(self, settings: dict):
        token_to_id = settings["model"]["vocab"] | _added_tokens(settings)
        self._is_byte_level = bool(settings.get("decoder"))
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + i): byte for i, byte in enumerate(non_printable_bytes)
        }
        id_to_bytes = [None] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            is_byte_token = self._is_byte_level and char_to_byte.keys() >= set(token)
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_token else token.encode()
            )
        self._spellings = pa.array(id_to_bytes, pa.binary())

    def with_texts(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Decode ``ids`` into a ``decoded`` column, in chunks because it needs far more memory."""
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            chunk = batch.slice(start, _DECODE_BATCH_SIZE)
            yield chunk.append_column("decoded", self.decode(chunk["ids"]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        values, offsets = from_list_array(ids)
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((values < 0) | (values > unknown_id), unknown_id, values)
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens)
        if not self._is_byte_level:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())


def _build_piece_encoder(model: dict) -> Callable[[str], tuple[int, ...]]:
    vocabulary = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    merges = Merges(vocabulary, model["merges"])

    @lru_cache(_PIECE_CACHE_SIZE)
    def encode_piece(piece: str) -> tuple[int, ...]:
        symbols = map(vocabulary.get, [*piece[:-1], piece[-1] + suffix])
        return tuple(merges.apply([symbol for symbol in symbols if symbol is not None]))

    return encode_piece


def _added_tokens(settings: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in settings.get("added_tokens", [])}


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    decoder = settings.get("decoder")
    if model["type"] != "BPE" or not settings.get("pre_tokenizer"):
        raise ValueError("Only BPE tokenizers with a pre-tokenizer are supported.")
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    for token in settings.get("added_tokens", []):
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token.get(name)]
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"{decoder['type']} decoder")
    if unsupported:
        raise ValueError(
            f"Unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
