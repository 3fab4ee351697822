"""Corpus pipeline: toxicity filtering, line and near deduplication, decontamination, BPE encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the
last preserves its input columns, regardless of their names. Rows with a null ``doc_id`` are
dropped, null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowspot.llm import (
    bpe,
    decontamination,
    line_templates,
    near_dedup,
    queries,
    toxicity,
)
from slowspot.llm.corpus import read_table
from slowspot.llm.leak_join import leaking_rows
from slowspot.llm.similarity_join import near_copy_classes
from slowspot.llm.tokenizing import TokenizerFile
from slowspot.llm.word_columns import word_table
from slowspot.scratch import materialize, materialize_step, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labels. Duplicates get the same result."""
    return toxicity.drop_toxic(docs, queries.severity_model(spark, sf_dir))


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines from every row and recompute ``n_chars``.

    Lines shared only by verified near duplicates, benchmark lines and contaminated documents are
    exempt. Stripping them here would leave fragments that the next two stages could no longer
    detect. One occurrence of each template and passage is also kept, so no content is lost.
    """
    words_df = materialize_step("words", word_table, docs)
    clusters_df = materialize_step("classes", near_copy_classes, words_df)
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    contaminated_df = materialize_step("leaks", leaking_rows, words_df, benchmark_df)
    release(words_df)
    return _remove_repeated_lines(
        docs, protected=benchmark_df, classes=clusters_df, ignored=contaminated_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact matches, near duplicates and repeated rows, keeping the lowest id."""
    return near_dedup.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Exemptions are no longer needed after this, so remaining recurring lines are removed too. Near
    duplicates can leave such lines if they only met the similarity threshold with their boilerplate.
    """
    clean_df = decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return _remove_repeated_lines(materialize(clean_df, "clean"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return ``(doc_id, n_tokens, ids, decoded)``."""
    tokenizer = TokenizerFile.read(queries.TRAINING_TOKENIZER)
    encoded_df = bpe.encode_documents(docs, tokenizer, decode=True)
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_template_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back."""
    source_df = docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_df = docs
        docs = materialize_step(name, stage, spark, docs, sf_dir)
        if previous_df is not source_df:
            release(previous_df)
    return docs


def _remove_repeated_lines(docs: DataFrame, **exemptions: DataFrame) -> DataFrame:
    stripped_df = line_templates.strip_recurring_lines(
        docs, keep_first=True, **exemptions
    )
    return stripped_df.withColumn("n_chars", F.length("text").cast("long"))
