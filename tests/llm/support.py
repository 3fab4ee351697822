"""Test helpers and small synthetic corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "one",
    "One  two\tthree\r\nfour \n five ",
    "It's 42 o'clock, isn't it? we'll see",
    "ΟΔΥΣΣΕΥΣ İstanbul straße école à la crème",
    "漢字とかな mixed 😀 👩‍👩‍👧",
    "no  break  　 wide\x85 x\x1c y\x00z ́",
    "before<|endoftext|> <|startoftext|>after <|ENDOFTEXT|>",
    "a" * 30_000,
    " ".join(f"w{n % 997}" for n in range(60_000)),
]
# The edge-case texts, plus the int64 boundary IDs, a duplicate row and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
    *[(77, "a row that comes twice")] * 2,
    (None, "a row without an id"),
]
NON_NULL_ID_ROWS = [row for row in EDGE_CASE_ROWS if row[0] is not None]

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "text_key row block salt kept keep_id class_id grade is_toxic dropped line place digest length "
    "value values path hit ids leaks n_tokens start score a.b"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def assert_passed_through(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that the clashing columns are unchanged and return the sorted ``(doc_id, text)`` rows."""
    table = result.toArrow()
    assert table.column_names == docs.columns
    assert all(set(table[name].to_pylist()) == {"mine"} for name in CLASHING_NAMES)
    return sort_rows(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def words_of(text: str | None) -> list[str]:
    """Split text into lowercase words, treating each Han or Hiragana character as a word."""
    spaced = regex.sub(r"[\p{Han}\p{Hiragana}]", r" \g<0> ", text or "")
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", spaced.lower())


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij", size: int = 4
) -> list[str]:
    """Generate ``num_words`` random words of ``size`` characters each."""
    return ["".join(rng.choices(alphabet, k=size)) for _ in range(num_words)]


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    result = list(words)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(result)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        result[position : position + num_removed] = random_words(
            rng, num_added, "uvwxyz", 6
        )
    return result
