"""Column-expression version of the :mod:`slowspot.llm.words` tokenizer, with different hashes."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once
from slowspot.llm.corpus import ROW_KEY, split_affected_docs, texts
from slowspot.scratch import materialize
from slowspot.sources.datasets import spread

# In scripts written without spaces, each character is a word. All are at or above U+0E00.
UNSPACED = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
MAYBE_UNSPACED = r"[^\x00-\x{0DFF}]"

# Each character class starts with a cheap check that rules out most characters.
_SEPARATOR = rf"[[^ {string.ascii_lowercase}]&&[^\p{{L}}\p{{M}}\p{{N}}]]"
_SINGLE_CHAR_WORD = f"[{MAYBE_UNSPACED}&&[{UNSPACED}]]"


def word_table(docs: DataFrame) -> DataFrame:
    """Tokenize each distinct row into ``(doc_id, text_key, is_greatest, words)``.

    ``is_greatest`` flags the maximum text per ID. A text with no words gets a single hash of its
    non-whitespace characters. This is expensive, so materialize the result once.
    """
    duplicate_ids = materialize(
        texts(docs).groupBy("doc_id").count().filter("count > 1"), "repeated"
    )
    affected, unaffected = map(texts, split_affected_docs(spread(docs), duplicate_ids))
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"), "text_key")
    )
    fallback = F.array(F.xxhash64(F.regexp_replace("text", r"(?U)[\s\x1C-\x1F]", "")))
    words = bind_once(
        word_keys(F.col("text")), lambda hashes: F.when(F.size(hashes) > 0, hashes)
    )
    return (
        unaffected.withColumn("is_greatest", F.lit(True))
        .union(affected.distinct().withColumn("is_greatest", row_num == 1))
        .select(*ROW_KEY, "is_greatest", F.coalesce(words, fallback).alias("words"))
    )


def word_keys(text: Column) -> Column:
    """Return a case-insensitive 64-bit hash for each word in ``text``."""
    # Case conversion would expand each of these letters into two characters.
    text = F.replace(F.replace(text, F.lit("İ"), F.lit("I")), F.lit("ß"), F.lit("ẞ"))
    spaced = F.regexp_replace(
        F.lower(F.upper(text)), f"({_SINGLE_CHAR_WORD})|{_SEPARATOR}", " $1 "
    )
    return F.transform(
        F.array_remove(F.split(spaced, " "), ""), lambda word: F.xxhash64(word)
    )


def ngram_key(words: Column, start: Column, length: int) -> Column:
    """Hash the n-gram of up to ``length`` words beginning at the zero-based index ``start``."""
    # Inside an array lambda, slicing would copy the whole word array for each n-gram.
    return F.xxhash64(*(F.get(words, start + offset) for offset in range(length)))
