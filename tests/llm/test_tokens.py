"""Tests for encoding, token counts and token files, using the tokenizers library as a reference."""

import hashlib
import json
import zlib
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from slowspot.llm import bpe, queries, token_files, tokenizing
from slowspot.llm.planes import PlaneReader, PlaneWriter
from slowspot.llm.token_counts import count_tokens
from slowspot.llm.token_files import read_token_files, write_token_files
from slowspot.llm.tokenizing import TextEncoder, TokenizerFile, library_encoder_factory
from tests.builders import read_rows, collect_rows
from tests.llm.support import (
    NON_NULL_ID_ROWS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85  　'.1aàéΣİ漢😀́", "'s", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


class Vocabulary:
    """A tokenizer file and the reference tokenizer loaded from it."""

    def __init__(self, file):
        self.file, self.library = file, file.load()

    def ids(self, text):
        return self.library.encode(text or "", add_special_tokens=False).ids

    def text(self, ids):
        return self.library.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module")
def by_word():
    return Vocabulary(TokenizerFile.read(queries.TRAINING_TOKENIZER))


@pytest.fixture(scope="module")
def by_byte():
    return Vocabulary(TokenizerFile.read(queries.COUNTING_TOKENIZER))


@pytest.fixture(scope="module", params=["by_word", "by_byte"])
def vocabulary(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def encoders(vocabulary):
    word_encoder = bpe.WordEncoder(vocabulary.file.settings())
    assert vocabulary.file.is_wordwise()
    return (
        TextEncoder(word_encoder.encode_words, True),
        library_encoder_factory(vocabulary.file)(),
    )


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, encoders, texts):
    for encoder in encoders:
        ids = encoder.encode(pa.array(texts, pa.string())).to_pylist()
        assert ids == [vocabulary.ids(text) for text in texts]


def test_encoding_is_correct_after_word_cache_reset(by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 40)
    encoder = library_encoder_factory(by_word.file)()
    for text in ["one", "one two three four five", "five one"]:
        assert encoder.encode(pa.array([text])).to_pylist() == [by_word.ids(text)]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(by_byte):
    config = by_byte.file.settings()
    config["pre_tokenizer"]["add_prefix_space"] = True
    modified_vocab = Vocabulary(TokenizerFile(json.dumps(config)))
    assert not modified_vocab.file.is_wordwise()
    ids = library_encoder_factory(modified_vocab.file)().encode(
        pa.array(["a\nb c", ""])
    )
    assert ids.to_pylist() == [modified_vocab.ids("a\nb c"), []]


def test_merges_apply_by_rank_then_left_to_right():
    ids = {
        token: token_id for token_id, token in enumerate(["a", "b", "ab", "aa", "aab"])
    }
    merges = bpe.Merges(ids, ["a b", "a a", "a ab"])
    assert merges.apply([0, 0, 0]) == [ids["aa"], ids["a"]]
    assert merges.apply([0, 0, 1]) == [ids["aab"]]
    assert merges.apply([]) == []


def test_edge_case_encoding_and_decoding_match_library(odd_docs, vocabulary):
    encoded = [(doc_id, vocabulary.ids(text)) for doc_id, text in NON_NULL_ID_ROWS]
    expected = sort_rows((doc_id, ids, vocabulary.text(ids)) for doc_id, ids in encoded)
    assert (
        collect_rows(bpe.encode_documents(odd_docs, vocabulary.file, decode=True))
        == expected
    )


def test_decoding_skips_invalid_token_ids(spark, by_byte):
    partial_char_ids = by_byte.ids("😀")[:1]
    rows = [
        (0, None),
        (1, [None, -1, 10**6, *by_byte.ids("hi")]),
        (2, partial_char_ids),
    ]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert collect_rows(bpe.decode_documents(df, by_byte.file)) == [
        (0, ""),
        (1, "hi"),
        (2, "�"),
    ]


def test_rejects_unsupported_tokenizer_options(odd_docs, by_word):
    config = by_word.file.settings()
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        bpe.encode_documents(odd_docs, TokenizerFile(json.dumps(config)))


def test_edge_case_token_counts_match_library(odd_docs, vocabulary, tmp_path):
    expected = [
        (n, len((t or "").encode()), len(vocabulary.ids(t)))
        for n, t in NON_NULL_ID_ROWS
    ]
    assert collect_rows(
        count_tokens(odd_docs, vocabulary.file, str(tmp_path))
    ) == sort_rows(expected)
    blank_duplicates = 3 if vocabulary.file.ignores_spacing() else 1
    assert (
        pq.read_table(tmp_path).num_rows
        == len(set(NON_NULL_ID_ROWS)) - blank_duplicates
    )


def test_reuses_cached_counts_and_appends_only_cache_misses(spark, by_byte, tmp_path):
    def get_counts(file):
        docs = documents(spark, enumerate(["known", "new", "new"]))
        return [n for _, _, n in collect_rows(count_tokens(docs, file, str(tmp_path)))]

    # Seed the cache with an impossible count to prove the text is not re-encoded.
    entry = pa.table(
        {"content_digest": [hashlib.sha256(b"known").digest()], "n_tokens": [99]}
    )
    pq.write_to_dataset(
        entry, tmp_path / f"tokenizer_digest={by_byte.file.version_digest()}"
    )
    assert get_counts(by_byte.file) == get_counts(by_byte.file) == [99, 1, 1]
    assert pq.read_table(tmp_path).num_rows == 2
    assert get_counts(replace(by_byte.file, content=by_byte.file.content + "\n")) == [
        1,
        1,
        1,
    ]


def make_plane_file(ids, chunk_ids, planes):
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, chunk_ids, planes)
    for doc_id, token_ids in enumerate(np.array_split(np.array(ids, np.uint32), 3)):
        writer.add(np.array([doc_id]), token_ids, np.array([len(token_ids)]))
    assert writer.finish() == (3, len(ids))
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("planes", ["byte", "bit"])
@settings(deadline=None)
@given(
    ids=st.lists(st.integers(0, 2**32 - 1)),
    chunk_ids=st.integers(1, 20),
    data=st.data(),
)
def test_plane_file_round_trips_any_range(planes, ids, chunk_ids, data):
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    reader = PlaneReader(pa.BufferReader(make_plane_file(ids, chunk_ids, planes)))
    assert reader.read(start, end).tolist() == ids[start:end]


def test_corruption_is_detected_and_isolated_to_its_chunk():
    # The file is corrupted on purpose.
    data = bytearray(make_plane_file(range(200), 100, "byte"))
    data[20] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(data)))
    assert reader.read(150, 152).tolist() == [150, 151]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(pa.BufferReader(bytes(data[:-1])))


def test_token_file_write_recovers_from_task_failure(
    spark, odd_docs, by_word, tmp_path, monkeypatch
):
    def fail_on_first_attempt(stream, *writer_args):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"torn")
            raise OSError("executor lost")
        return PlaneWriter(stream, *writer_args)

    monkeypatch.setattr(token_files, "PlaneWriter", fail_on_first_attempt)
    output_dir = str(tmp_path / "team's 100% tokens")
    write_token_files(
        odd_docs, by_word.file, output_dir, end_id=70_000, planes="bit", chunk_ids=999
    )
    encoded = sorted(
        (doc_id, [*by_word.ids(text), 70_000]) for doc_id, text in NON_NULL_ID_ROWS
    )
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert collect_rows(read_token_files(spark, output_dir)) == sort_rows(expected)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(odd_docs, by_word.file, output_dir, end_id=2)


def test_queries_return_no_rows_for_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.cached_token_counts(spark, tmp_path).isEmpty()
    assert queries.token_file_round_trip(spark, tmp_path).isEmpty()
    assert queries.bpe_round_trip(spark, tmp_path).isEmpty()


def test_queries_match_library(spark, data_root, by_word, by_byte):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = data_root / "sf0.001"
    count_rows = []
    file_rows = []
    round_trip_rows = []
    offset = 0
    for doc_id, text in sorted(
        (r["doc_id"], r["text"]) for r in read_rows(data_dir, "documents")
    ):
        ids = by_word.ids(text)
        token_count = len(by_byte.ids(text))
        count_rows.append((doc_id, len(text.encode()), token_count, token_count > 1024))
        file_rows.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        serialized_ids = " ".join(map(str, ids))
        round_trip_rows.append(
            (doc_id, len(ids), digest(serialized_ids), digest(by_word.text(ids)))
        )
        offset += len(ids) + 1

    uncoalesced_session = spark.newSession()
    uncoalesced_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert collect_rows(queries.cached_token_counts(spark, data_dir)) == sort_rows(
        count_rows
    )
    assert collect_rows(
        queries.token_file_round_trip(uncoalesced_session, data_dir)
    ) == sort_rows(file_rows)
    assert collect_rows(queries.bpe_round_trip(spark, data_dir)) == sort_rows(
        round_trip_rows
    )
