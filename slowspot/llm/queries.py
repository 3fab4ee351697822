"""Queries that run the operators on the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowspot import scratch
from slowspot.llm import (
    bpe,
    decontamination,
    exact_dedup,
    line_templates,
    lm_scoring,
    near_dedup,
    secret_scan,
    token_counts,
    token_files,
    toxicity,
)
from slowspot.llm.corpus import ROW_KEY, read_table, texts
from slowspot.llm.tokenizing import TokenizerFile

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 2


def severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Fit the toxicity model, with one grade per value of ``labels.toxic``."""
    grades = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return toxicity.fit_severity(_read_documents(spark, data_dir), grades)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, most probable grade and toxicity flag."""
    scored = toxicity.score_severity(
        _read_documents(spark, data_dir), severity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", "expected_severity", F.col("grade").cast("int"), "is_toxic"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, targeting those labelled high quality."""
    target_ids = read_table(spark, data_dir, "labels").filter("quality = 1")
    return lm_scoring.cross_entropy_difference(
        _read_documents(spark, data_dir), target_ids
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_dedup.near_duplicate_classes(_read_documents(spark, data_dir))


def without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents from each document's text."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return line_templates.strip_recurring_lines(docs, count_as="lines_dropped")


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Locate candidate secrets and classify them with a forest trained on ``findings``.

    The report includes only the first characters of each candidate to avoid leaking secrets.
    """
    forest = secret_scan.fit_forest(findings)
    classified = secret_scan.classify_candidates(
        secret_scan.find_candidates(docs, "source"), forest
    )
    return classified.select(
        "doc_id",
        "start",
        F.length("value").alias("length"),
        F.left("value", F.lit(3)).alias("begins_with"),
        "votes",
        "is_secret",
    )


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, using a fresh cache."""
    counts = token_counts.count_tokens(
        _read_documents(spark, data_dir),
        TokenizerFile.read(COUNTING_TOKENIZER),
        scratch.new_scratch_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    output_dir = scratch.new_scratch_path(spark, "tokens")
    tokenizer = TokenizerFile.read(TRAINING_TOKENIZER)
    token_files.write_token_files(
        _read_documents(spark, data_dir), tokenizer, output_dir, END_OF_DOCUMENT
    )
    stored = token_files.read_token_files(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = TokenizerFile.read(TRAINING_TOKENIZER)
    return bpe.encode_documents(
        _read_documents(spark, data_dir), tokenizer, decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count and minimum edit distance."""
    flagged = decontamination.flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        F.array_min("leaks.edits").alias("fewest_edits"),
        "leaks",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the digest of its normalised text."""
    docs = _read_documents(spark, data_dir)
    digest = exact_dedup.content_digest(F.col("text")).alias("text_sha256")
    digests = texts(docs).select(*ROW_KEY, digest).dropDuplicates(ROW_KEY)
    return (
        exact_dedup.group_exact_duplicates(docs).join(digests, ROW_KEY).drop("text_key")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
