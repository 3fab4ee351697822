"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from slowspot.llm.corpus import SCHEMAS
from slowspot.llm.queries import TRAINING_TOKENIZER
from slowspot.llm.tokenizing import TokenizerFile
from slowspot.scratch import materialize
from tests.builders import collect_rows
from tests.llm import support
from tests.llm.support import edited, random_words

RNG = random.Random(0)
CLEAN_DOCS = {100 + n: " ".join(random_words(RNG, 150)) for n in range(30)}
TOXIC_DOCS = {
    200 + n: " ".join(random_words(RNG, 50) + ["smite", "wreck"]) for n in range(12)
}
BENCHMARK_ITEM = "\n".join(" ".join(random_words(RNG, 10)) for _ in range(3))
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[100].upper(),
    301: " ".join(edited(RNG, CLEAN_DOCS[101].split(), 1)),
}
# The benchmark item appears in enough documents for its middle line to look like boilerplate.
CONTAMINATED_DOCS = {
    400 + n: " ".join([*random_words(RNG, 50), BENCHMARK_ITEM + "s" * n])
    for n in range(12)
}
DOCS_WITH_FOOTERS = {
    doc_id: f"{text}\nPage {doc_id} of the archive"
    for doc_id, text in CLEAN_DOCS.items()
}
ROWS = [
    *support.EDGE_CASE_ROWS,
    *(DOCS_WITH_FOOTERS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
]


def write_tables(spark, folder, **tables):
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture
def folder(spark, tmp_path):
    labels = (
        [(n, None, 0) for n in CLEAN_DOCS]
        + [(n, 1, 1) for n in list(TOXIC_DOCS)[:10]]
        + [(5, 1, None)]
    )
    documents = [(*row, None, None, None) for row in ROWS]
    benchmark = [(1, BENCHMARK_ITEM), (2, None)]
    return write_tables(
        spark, tmp_path, documents=documents, labels=labels, benchmark=benchmark
    )


def test_each_stage_transforms_previous_stage_output(spark, folder):
    docs = source_df = support.with_clashing_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    expected_ids = {doc_id for doc_id, _ in ROWS} - {None}
    blank_duplicate_ids = {1, 2, 3}
    removed_by_stage = [
        TOXIC_DOCS,
        [],
        {*DUPLICATE_DOCS, *blank_duplicate_ids},
        CONTAMINATED_DOCS,
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs = materialize(stage(spark, docs, folder), "stage")
        expected_ids = expected_ids - set(removed_ids)
        rows = support.assert_passed_through(docs, source_df)
        assert {doc_id for doc_id, _ in rows} == expected_ids

    texts = dict(rows)
    assert (
        len(rows) == len(expected_ids)
        and docs.where("NOT n_chars <=> length(text)").isEmpty()
    )
    assert {doc_id: texts[doc_id] for doc_id in CLEAN_DOCS} == CLEAN_DOCS | {
        100: DOCS_WITH_FOOTERS[100]
    }
    tokenizer = TokenizerFile.read(TRAINING_TOKENIZER).load()
    expected_tokens = {
        n: tokenizer.encode(t or "", add_special_tokens=False).ids
        for n, t in texts.items()
    }
    assert (
        dict(collect_rows(corpus_pipeline.encode(spark, docs, folder), "doc_id", "ids"))
        == expected_tokens
    )


def texts_after_each_cleaning_stage(spark, folder, texts):
    docs = support.documents(spark, texts.items())
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = materialize(stage(spark, docs, folder), "stage")
        yield dict(collect_rows(docs, "doc_id", "text"))


def test_keeps_one_copy_of_passage_that_dominates_distinct_documents(spark, tmp_path):
    rng = random.Random(1)

    def make_line(num_words):
        return " ".join(random_words(rng, num_words))

    passage = make_line(60)
    body = make_line(400)
    banner = make_line(400)
    note = make_line(20)
    suffixes = {n: make_line(15 + n) for n in range(26)}
    texts = {n: f"{passage}\n{text}" for n, text in suffixes.items()}
    texts |= {100 + n: f"{body}\n{make_line(1)}" for n in range(12)}
    texts |= {200 + n: f"{banner}\n{make_line(200)}" for n in range(10)}
    # These documents are near duplicates only until the banner is stripped.
    texts |= {300 + n: f"{banner}\n{note}\n{make_line(8)}" for n in range(10)}
    stripped, _, cleaned = texts_after_each_cleaning_stage(
        spark, write_tables(spark, tmp_path), texts
    )
    assert (
        {n: stripped[n] for n in suffixes}
        == {n: cleaned[n] for n in suffixes}
        == suffixes | {0: texts[0]}
    )
    assert (
        set(texts) - set(cleaned) == set(range(101, 112)) and cleaned[100] == texts[100]
    )
    assert [
        sum(part in text for text in cleaned.values()) for part in (banner, note)
    ] == [1, 1]


def test_line_stage_strips_rare_passage_but_preserves_near_duplicates_and_leaks(
    spark, folder
):
    rng = random.Random(2)
    passage = CLEAN_DOCS[100]
    leak = f"{CLEAN_DOCS[101]} {BENCHMARK_ITEM}"
    suffixes = [" ".join(random_words(rng, 90)) for _ in range(4)]
    texts = {
        n: f"{prefix}\n{suffixes[n]}"
        for n, prefix in enumerate([passage, passage, leak, leak])
    }
    texts |= {4: f"{CLEAN_DOCS[102]}\none", 5: f"{CLEAN_DOCS[102]}\ntwo"}
    assert next(texts_after_each_cleaning_stage(spark, folder, texts)) == texts | {
        1: suffixes[1]
    }


def test_line_stage_uses_no_python_udfs(spark, folder, monkeypatch, capsys):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    docs = support.documents(
        spark, (DOCS_WITH_FOOTERS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items()
    )
    materialize(corpus_pipeline.remove_template_lines(spark, docs, folder), "stage")
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and not re.findall(
        "InArrow|InPandas|EvalPython", plans
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    encoded = corpus_pipeline.run(spark, write_tables(spark, tmp_path))
    assert (
        encoded.columns == ["doc_id", "n_tokens", "ids", "decoded"]
        and encoded.isEmpty()
    )
