"""Boilerplate line detection using a fixed-depth log-template parse tree (He et al., 2017).

Obviously variable tokens, such as numbers, emails and URLs, are masked first. Each line is then
assigned to a leaf by its token count and leading tokens. The sequential algorithm merges a leaf's
lines one by one; this implementation counts token frequencies per position instead, so the
templates do not depend on line order. Rare tokens become wildcards.

Long passages do not repeat by chance, so they need no template: an exact match between two
distinct texts is enough.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once
from slowspot.llm.corpus import ROW_KEY, split_affected_docs, collapse_whitespace, texts
from slowspot.llm.word_columns import MAYBE_UNSPACED, UNSPACED
from slowspot.operators.grouping import bitmap_semi_join, salted_join
from slowspot.scratch import materialize, materialize_step, release

WILDCARD = "<*>"

# A token containing a digit, "@" or "://" is variable regardless of its position.
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"

# A token is constant if its support is at least this fraction of the lowest support among its
# line's core tokens (see _mine_templates).
_CONSTANT_SHARE = 0.5

# Leaves within these limits are aggregated in a single row to avoid shuffling one row per token.
_SMALL_LEAF_SHAPES = 512
_SMALL_LEAF_BYTES = 2**20


@dataclass(frozen=True)
class TemplateTree:
    """Line parsing settings and recurrence thresholds.

    The first ``depth`` tokens select the leaf. ``similarity`` is the minimum fraction of a line's
    tokens that must match its template. A template is recurring if it appears in ``min_documents``
    distinct texts, so exact duplicates do not turn a text into boilerplate.

    A passage is one or more consecutive lines with more than ``passage_words`` words. It is
    recurring if it appears in two distinct texts, ignoring whitespace differences and blank lines.
    """

    depth: int = 2
    similarity: float = 0.7
    min_documents: int = 10
    passage_words: int = 50

    def __post_init__(self):
        min_size = min(self.depth, self.passage_words)
        if min_size < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(f"Out of range: {self}")


def find_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    protected: DataFrame | None = None,
    classes: DataFrame | None = None,
    ignored: DataFrame | None = None,
) -> DataFrame:
    """Return ``(doc_id, text_key, line_no, template, documents, is_first)`` per boilerplate line.

    Lines are split on line feeds and numbered from 0. ``template`` is null for a line that recurs
    only as part of a passage. ``is_first`` marks the first occurrence of a template or passage in
    the document with the lowest id. A line with no letters outside its variable fields, such as a
    row of numbers, has no template. Blank lines are never boilerplate, nor are lines that match a
    line of ``protected.text`` after whitespace normalisation.

    Duplicate rows are reported once. Rows whose key is in ``ignored`` are excluded from both the
    counts and the output.

    ``classes`` maps every ``doc_id`` to a ``class_id``, the id of the representative document of
    its near-duplicate cluster. Each cluster then counts as one text, so content shared only within
    a cluster is not recurring. A line marked ``is_first`` in one member is marked in all of them,
    so the members remain near duplicates.
    """
    line_summaries = _summarize_lines(texts(docs), tree, *ROW_KEY)
    if ignored is not None:
        line_summaries = line_summaries.join(ignored, ROW_KEY, "left_anti")
    line_summaries = materialize(line_summaries, "outlines")

    def exclude_protected(df: DataFrame) -> DataFrame:
        if protected is None:
            return df
        return df.join(_summarize_lines(protected, tree), "line_key", "left_anti")

    passages = _find_candidate_passages(line_summaries, tree)
    lines = _find_candidate_lines(docs, exclude_protected(line_summaries), tree)
    release(line_summaries)
    masked_lines = materialize_step("shapes", _aggregate_masked_lines, lines)
    occurrences = lines.select(
        *ROW_KEY, "line_no", F.xxhash64("shape").alias("shape_key")
    )
    parsed = materialize(
        salted_join(
            occurrences,
            _mine_templates(masked_lines, tree),
            "shape_key",
            "doc_id",
            "inner",
        ),
        "parsed",
    )
    release(lines, masked_lines)

    passage_lines = _filter_recurring(passages, "passage", 2, classes).select(
        *ROW_KEY, "documents", "is_first", F.inline("lines")
    )
    return (
        _filter_recurring(parsed, "template", tree.min_documents, classes)
        .unionByName(exclude_protected(passage_lines), allowMissingColumns=True)
        .groupBy(*ROW_KEY, "line_no")
        .agg(
            F.max("template").alias("template"),
            F.max("documents").alias("documents"),
            F.bool_and("is_first").alias("is_first"),
        )
    )


def strip_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    protected: DataFrame | None = None,
    keep_first: bool = False,
    count_as: str | None = None,
    classes: DataFrame | None = None,
    ignored: DataFrame | None = None,
) -> DataFrame:
    """Remove boilerplate lines from each document, optionally counting them in column ``count_as``.

    With ``keep_first``, the first occurrence of each template and passage in the corpus is kept.
    Texts with no lines removed, including nulls, are unchanged. A text with all its lines removed
    becomes an empty string.

    Long texts are not truncated, other columns are preserved, and empty input returns no rows.
    Duplicate input rows produce duplicate output rows.
    """
    recurring_lines = find_recurring_lines(docs, tree, protected, classes, ignored)
    lines_to_drop = materialize(
        (recurring_lines.filter(~F.col("is_first")) if keep_first else recurring_lines)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list("line_no").alias("dropped")),
        "dropped-lines",
    )
    affected, unaffected = split_affected_docs(docs, lines_to_drop)
    joined = texts(affected, F.struct("*").alias("row")).join(
        lines_to_drop, ROW_KEY, "left"
    )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    text = F.col("row.text")
    stripped = F.when(F.isnull("dropped"), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )
    row = F.col("row").withField("text", stripped)
    if count_as:
        row = row.withField(count_as, F.coalesce(F.array_size("dropped"), F.lit(0)))
        unaffected = unaffected.withColumn(count_as, F.lit(0))
    return joined.select(row.alias("row")).select("row.*").union(unaffected)


def _filter_recurring(
    occurrences: DataFrame, key: str, least: int, classes: DataFrame | None
) -> DataFrame:
    """Keep rows whose ``key`` is in ``least`` or more texts; add ``documents`` and ``is_first``."""
    if classes is None:
        text_id = F.col("text_key")
        owner_key = F.struct(*ROW_KEY)
        first_owner = F.min(owner_key)
    else:
        occurrences = occurrences.join(classes.select("doc_id", "class_id"), "doc_id")
        text_id = owner_key = F.col("class_id")
        # Prefer cluster representatives: a line kept only in a duplicate is lost on deduplication.
        first_owner = F.coalesce(
            F.min(F.when(owner_key == F.col("doc_id"), owner_key)), F.min(owner_key)
        )
    recurring = (
        occurrences.groupBy(key)
        .agg(F.count_distinct(text_id).alias("documents"), first_owner.alias("first"))
        .filter(F.col("documents") >= least)
    )
    first_line_no = F.min("line_no").over(Window.partitionBy(*ROW_KEY, key))
    return salted_join(occurrences, recurring, key, "doc_id", "inner").withColumn(
        "is_first", (owner_key == F.col("first")) & (F.col("line_no") == first_line_no)
    )


def _summarize_lines(df: DataFrame, tree: TemplateTree, *kept: str) -> DataFrame:
    """Return the ``kept`` columns and ``(line_no, rank, line_key, words, leaf)`` per non-blank line.

    ``rank`` numbers the non-blank lines consecutively. ``leaf`` is null for lines with no letters.
    """
    line = F.col("line")
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda text, i: F.struct(i.alias("line_no"), text.alias("text")),
    )
    non_blank_lines = F.filter(numbered_lines, lambda entry: entry["text"].rlike(r"\S"))
    space_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    leaf = F.xxhash64(
        space_count, _mask_variables(F.substring_index(line, " ", tree.depth))
    )
    word_count = F.regexp_count(line, F.lit(f"[{UNSPACED}]|[^ {UNSPACED}]+"))
    return (
        df.select(*kept, F.posexplode(non_blank_lines).alias("rank", "entry"))
        .withColumn("line", _normalize_line(F.col("entry.text")))
        .select(
            *kept,
            "entry.line_no",
            "rank",
            F.xxhash64(line).alias("line_key"),
            F.when(line.rlike(MAYBE_UNSPACED), word_count)
            .otherwise(space_count + 1)
            .alias("words"),
            F.when(line.rlike(r"\p{L}"), leaf).alias("leaf"),
        )
    )


def _find_candidate_passages(
    line_summaries: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return ``(doc_id, text_key, line_no, passage, lines)`` for passages that could recur.

    The candidates are the shortest passage starting at each line and the shortest ending at it.
    Longer passages are covered by the ones they contain. Only runs of lines that also appear in
    other texts are searched.
    """
    shared_lines = materialize(
        line_summaries.groupBy("line_key")
        .agg((F.min("text_key") < F.max("text_key")).alias("is_shared"))
        .filter("is_shared"),
        "shared-lines",
    )
    text_window = Window.partitionBy(*ROW_KEY).orderBy("rank")
    run_window = Window.partitionBy(*ROW_KEY, "run")
    line = F.struct("line_no", "line_key")

    def collect_passage(frame: WindowSpec) -> Column:
        is_long = F.sum("words").over(frame) > tree.passage_words
        return F.when(is_long, F.sort_array(F.collect_list(line).over(frame)))

    forward_passage = collect_passage(
        run_window.orderBy("start").rangeBetween(0, tree.passage_words)
    )
    backward_passage = collect_passage(
        run_window.orderBy("end").rangeBetween(-tree.passage_words, 0)
    )
    candidates = F.array_distinct(F.array_compact(F.array("ahead", "behind")))
    passages = materialize(
        bitmap_semi_join(line_summaries, shared_lines, "line_key")
        .repartition(*ROW_KEY)
        .distinct()
        .withColumn("run", F.col("rank") - F.row_number().over(text_window))
        .withColumn("end", F.sum("words").over(text_window))
        .withColumn("start", F.col("end") - F.col("words"))
        .withColumns({"ahead": forward_passage, "behind": backward_passage})
        .select(*ROW_KEY, F.explode(candidates).alias("lines"))
        .withColumn("line_no", F.col("lines")[0]["line_no"])
        .withColumn("passage", F.xxhash64("lines.line_key")),
        "passages",
    )
    release(shared_lines)
    return passages


def _find_candidate_lines(
    docs: DataFrame, line_summaries: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return ``(doc_id, text_key, line_no, leaf, shape)`` for lines whose template could recur.

    ``shape`` is the masked line. Most lines are the only line in their leaf, so leaves are counted
    and filtered before any line text is shuffled.
    """
    line = F.col("line")
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    leaves = line_summaries.filter(F.isnotnull("leaf")).select(
        *ROW_KEY, "line_no", "leaf"
    )
    frequent_leaves = (
        leaves.groupBy("leaf")
        .agg(F.count_distinct("text_key").alias("texts"))
        .filter(F.col("texts") >= tree.min_documents)
    )
    candidate_keys = materialize(
        salted_join(leaves, frequent_leaves, "leaf", "doc_id", "inner"), "wanted-lines"
    )

    all_lines = texts(docs).select(*ROW_KEY, numbered_lines)
    candidate_lines = materialize(
        bitmap_semi_join(all_lines, candidate_keys, F.xxhash64("doc_id", "line_no"))
        .join(candidate_keys, [*ROW_KEY, "line_no"])
        .select(
            *ROW_KEY,
            "line_no",
            "leaf",
            _mask_variables(_normalize_line(line)).alias("shape"),
        )
        .distinct(),
        "lines",
    )
    release(candidate_keys)
    return candidate_lines


def _aggregate_masked_lines(lines: DataFrame) -> DataFrame:
    """Return ``(leaf, shape, texts, is_small)`` per masked line; ``is_small`` refers to its leaf."""
    masked_lines = materialize(
        lines.groupBy("leaf", "shape").agg(F.count_distinct("text_key").alias("texts")),
        "shapes",
    )
    within_byte_limit = F.sum(F.octet_length("shape")) <= _SMALL_LEAF_BYTES
    is_small = (F.count("*") <= _SMALL_LEAF_SHAPES) & within_byte_limit
    leaves = masked_lines.groupBy("leaf").agg(is_small.alias("is_small"))
    return salted_join(masked_lines, leaves, "leaf", "shape", "inner")


def _frequent_tokens_in_small_leaves(keyed: DataFrame, least: int) -> DataFrame:
    """Return ``(shape_key, fields)`` with the frequent tokens of each masked line.

    ``fields`` holds ``(support, place)`` for each token with a support of ``least`` or more.
    """
    lines = F.col("lines")

    def build_support_map(position: Column) -> Column:
        def repeat_token(line: Column) -> Column:
            count = F.least(line["texts"], F.lit(least)).cast("int")
            return F.array_repeat(line["tokens"][position], count)

        def build_support_entry(token: Column) -> Column:
            matching_lines = F.filter(
                lines, lambda line: line["tokens"][position] == token
            )
            support = F.aggregate(
                matching_lines["texts"], F.lit(0).cast("long"), lambda acc, x: acc + x
            )
            return F.struct(token.alias("token"), support.alias("support"))

        def filter_frequent(sorted_tokens: Column) -> Column:
            return F.filter(
                sorted_tokens,
                lambda token, i: token == F.get(sorted_tokens, i + (least - 1)),
            )

        tokens = bind_once(
            F.sort_array(F.flatten(F.transform(lines, repeat_token))), filter_frequent
        )
        return F.map_from_entries(
            F.transform(F.array_distinct(tokens), build_support_entry)
        )

    def lookup_support(line: Column, support_maps: Column) -> Column:
        def build_field(token: Column, position: Column) -> Column:
            support = F.try_element_at(support_maps[position], token)
            return F.struct(support.alias("support"), position.alias("place"))

        fields = F.filter(
            F.transform(line["tokens"], build_field), lambda f: f["support"].isNotNull()
        )
        return F.struct(line["shape_key"].alias("shape_key"), fields.alias("fields"))

    support_by_position = F.transform(
        lines[0]["tokens"], lambda _, position: build_support_map(position)
    )
    rows = bind_once(
        support_by_position,
        lambda maps: F.transform(lines, lambda line: lookup_support(line, maps)),
    )
    return (
        keyed.groupBy("leaf")
        .agg(F.collect_list(F.struct("shape_key", "texts", "tokens")).alias("lines"))
        .select(F.inline(rows))
    )


def _supported_in_large_leaves(keyed: DataFrame, least: int) -> DataFrame:
    """Like :func:`_frequent_tokens_in_small_leaves`, but distribute each leaf across tasks."""
    fields = keyed.select(
        "shape_key", "leaf", "texts", F.posexplode("tokens").alias("place", "token")
    ).select(
        "shape_key",
        "texts",
        "place",
        F.xxhash64("leaf", "place", "token").alias("field"),
    )
    frequent_fields = (
        fields.groupBy("field")
        .agg(F.sum("texts").alias("support"))
        .filter(F.col("support") >= least)
    )
    return (
        salted_join(
            fields.drop("texts"), frequent_fields, "field", "shape_key", "inner"
        )
        .groupBy("shape_key")
        .agg(F.collect_list(F.struct("support", "place")).alias("fields"))
    )


def _mine_templates(masked_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``(shape_key, template)`` for masked lines that share enough tokens with other lines.

    A line's core tokens are the top ``similarity`` fraction of its tokens by support in its leaf.
    """
    keyed = masked_lines.withColumns(
        {"shape_key": F.xxhash64("shape"), "tokens": F.split("shape", " ")}
    )
    frequent_tokens = (
        _frequent_tokens_in_small_leaves(keyed.filter("is_small"), tree.min_documents)
        .union(
            _supported_in_large_leaves(keyed.filter("NOT is_small"), tree.min_documents)
        )
        .withColumn("fields", F.sort_array("fields", False))
    )

    core_size = F.ceil(F.round(F.size("tokens") * tree.similarity, 6)).cast("int")
    min_support = F.try_element_at("fields", core_size)["support"] * _CONSTANT_SHARE
    constant_positions = F.filter(
        "fields", lambda field: field["support"] >= min_support
    )["place"]
    variable_positions = F.array_except(
        F.sequence(F.lit(0), F.size("tokens") - 1), constant_positions
    )
    template_tokens = F.concat(
        F.transform(
            constant_positions,
            lambda position: _token_struct(position, F.col("tokens")[position]),
        ),
        F.transform(
            variable_positions,
            lambda position: _token_struct(position, F.lit(WILDCARD)),
        ),
    )
    return (
        keyed.join(frequent_tokens, "shape_key")
        .filter(min_support.isNotNull())
        .select(
            "shape_key",
            F.array_join(F.sort_array(template_tokens)["token"], " ").alias("template"),
        )
        .filter(F.col("template").rlike(r"\p{L}"))
    )


def _token_struct(position: Column, token: Column) -> Column:
    return F.struct(position.alias("place"), token.alias("token"))


def _normalize_line(line: Column) -> Column:
    return F.trim(collapse_whitespace(line))


def _mask_variables(tokens: Column) -> Column:
    return F.regexp_replace(
        tokens, rf"(?<![^ ])[^ ]*?(?:{_VARIABLE_TOKEN_PATTERN})[^ ]*", WILDCARD
    )
