"""Find documents that contain a benchmark item, using only DataFrame functions.

A pattern that allows ``k`` edits is split into ``k + 1`` segments, so any match contains at least
one segment verbatim. Segment prefixes (seeds) are joined to the n-grams of the texts, and the
context around each hit is verified by exact edit distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once, evaluate_once
from slowspot.llm.corpus import ROW_KEY
from slowspot.llm.decontamination import PIECE_WORDS, MatchConfig
from slowspot.llm.word_columns import word_keys
from slowspot.operators.grouping import bitmap_semi_join
from slowspot.scratch import materialize, materialize_with_metrics

_SEED_WORDS = 5


def leaking_rows(
    worded: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, text_key)`` for ``word_table`` rows with a leak as defined by ``matching``.

    All leaks are found, regardless of ``matching.recall``. Null and empty texts never match.
    """
    seeds, metrics = materialize_with_metrics(
        _build_seeds(_patterns(benchmark, matching)),
        "seeds",
        widths=F.collect_set("width"),
        reach=F.max(F.size("pattern") + F.col("edits")),
    )
    if not metrics["widths"]:
        return worded.select(*ROW_KEY).limit(0)

    words = F.col("words")
    shifts = range(max(metrics["widths"]))
    shifted = [
        F.slice(words, shift + 1, F.size(words)).alias(f"word_{shift}")
        for shift in shifts
    ]
    ngram_words = [F.col(f"run.word_{shift}") for shift in shifts]
    keys = F.array(*(F.xxhash64(*ngram_words[:width]) for width in metrics["widths"]))
    ngrams = worded.select(
        *ROW_KEY, F.posexplode(F.arrays_zip(*shifted)).alias("place", "run")
    )
    ngrams = ngrams.select(*ROW_KEY, "place", F.explode(keys).alias("seed"))
    hits = materialize(
        bitmap_semi_join(ngrams, seeds, "seed")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("place", "seed")).alias("hits")),
        "hits",
    )

    def extract_context(hit: Column) -> Column:
        words_before = F.least(hit["place"], F.lit(metrics["reach"]))
        end = F.least(hit["place"] + metrics["reach"], F.size(words))
        context = F.transform(
            F.sequence(hit["place"] - words_before, end - 1), lambda i: words[i]
        )
        return F.struct(
            hit["seed"].alias("seed"),
            words_before.alias("lead"),
            context.alias("around"),
        )

    pattern = F.col("pattern")
    max_edits = F.col("edits")
    region_start = F.greatest(F.col("lead") - F.col("offset") - max_edits, F.lit(0))
    region = F.slice("around", region_start + 1, F.size(pattern) + 2 * max_edits)
    return (
        bitmap_semi_join(worded, hits, "doc_id")
        .join(hits, ROW_KEY)
        .select(*ROW_KEY, F.inline(F.transform("hits", extract_context)))
        .join(seeds, "seed")
        .filter(_matches_region(pattern, region, max_edits))
        .select(*ROW_KEY)
        .distinct()
    )


def _patterns(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return ``(pattern, edits)`` for each item's evenly sized pieces and exact-match excerpts.

    If an item is within the edit rate, at least one of its pieces is too.
    """
    num_words = F.size("words").cast("long")
    items = (
        benchmark.filter(F.isnotnull("text"))
        .select(evaluate_once(word_keys(F.make_valid_utf8("text")), "words"))
        .filter(num_words >= matching.min_words)
    )
    num_pieces = F.ceil(num_words / PIECE_WORDS)

    def slice_piece(i: Column) -> Column:
        start = F.floor((i - 1) * num_words / num_pieces)
        end = F.floor(i * num_words / num_pieces)
        return F.slice("words", start + 1, end - start)

    pieces = F.transform(F.sequence(F.lit(1), num_pieces), slice_piece)
    max_edits = F.floor(F.size("pattern") * matching.edit_rate + 1e-9).cast("int")
    starts = F.sequence(F.lit(1), num_words - matching.excerpt_words + 1)
    excerpts = F.transform(
        starts, lambda start: F.slice("words", start, matching.excerpt_words)
    )
    excerpts = F.when(num_words >= matching.excerpt_words, excerpts)
    return (
        items.select(F.explode(pieces).alias("pattern"))
        .withColumn("edits", max_edits)
        .union(items.select(F.explode(excerpts), F.lit(0)))
        .distinct()
    )


def _build_seeds(patterns: DataFrame) -> DataFrame:
    """Return one row per segment, with its ``offset`` and ``seed`` (a hash of its first words)."""
    segment_length = F.floor(F.size("pattern") / (F.col("edits") + 1)).cast("int")
    return (
        patterns.withColumn("width", F.least(segment_length, F.lit(_SEED_WORDS)))
        .withColumn(
            "offset",
            F.explode(
                F.sequence(F.lit(0), F.col("edits") * segment_length, segment_length)
            ),
        )
        .withColumn(
            "seed", F.xxhash64(F.slice("pattern", F.col("offset") + 1, F.col("width")))
        )
    )


def _matches_region(pattern: Column, region: Column, max_edits: Column) -> Column:
    """Return whether a matching passage starts at most ``2 * max_edits`` words into ``region``."""

    def encode_as_string(words: Column) -> Column:
        # Map each distinct pattern word to its own character, and all other words to a shared one.
        chars = F.transform(
            words, lambda word: F.char(F.array_position(pattern, word) + 32)
        )
        return F.array_join(chars, "")

    def has_fuzzy_match(pattern_str: Column, region_str: Column) -> Column:
        def matches_at(start: Column) -> Column:
            lengths = F.sequence(
                F.size(pattern) - max_edits, F.size(pattern) + max_edits
            )
            return F.exists(
                lengths,
                lambda n: F.levenshtein(pattern_str, F.substr(region_str, start, n))
                <= max_edits,
            )

        starts = F.sequence(F.lit(1), 2 * max_edits + 1)
        return region_str.contains(pattern_str) | F.exists(starts, matches_at)

    encoded_pair = F.array(encode_as_string(pattern), encode_as_string(region))
    return (
        F.when(max_edits == 0, pattern == region)
        .when(F.size(F.array_except(pattern, region)) > max_edits, False)
        .otherwise(
            bind_once(encoded_pair, lambda pair: has_fuzzy_match(pair[0], pair[1]))
        )
    )
