"""Tests for recurring line detection, using synthetic boilerplate and a pure Python reference."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from slowspot.llm import line_templates, queries
from slowspot.llm.line_templates import (
    TemplateTree,
    find_recurring_lines,
    strip_recurring_lines,
)
from tests.builders import read_rows, collect_rows
from tests.llm import support
from tests.llm.support import documents, sort_rows, random_words


def reference_passage_lines(rows, tree):
    spans_by_hash = defaultdict(list)
    for _, text in rows:
        tokenized_lines = [
            re.findall(r"\S+", line, re.ASCII) for line in text.split("\n")
        ]
        lines = [
            (n, hash(tuple(tokens)), len(tokens))
            for n, tokens in enumerate(tokenized_lines)
            if tokens
        ]
        for start, (first, _, _) in enumerate(lines):
            passage_hash, num_words = None, 0
            for last, line_hash, line_length in lines[start:]:
                passage_hash = hash((passage_hash, line_hash))
                num_words = num_words + line_length
                if num_words > tree.passage_words:
                    spans_by_hash[passage_hash].append((text, first, last))
    return {
        (text, n)
        for spans in spans_by_hash.values()
        if len({text for text, _, _ in spans}) > 1
        for text, first, last in spans
        for n in range(first, last + 1)
    }


def reference_stripped_rows(rows, tree):
    def get_shape(line):
        tokens = re.findall(r"\S+", line, re.ASCII)
        return tuple(
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        )

    def get_field_keys(tokens):
        return [
            (len(tokens), tokens[: tree.depth], *field) for field in enumerate(tokens)
        ]

    def infer_template(tokens):
        counts = [field_counts[key] for key in get_field_keys(tokens)]
        core_support = sorted(counts, reverse=True)[
            math.ceil(round(len(tokens) * tree.similarity, 6)) - 1
        ]
        min_support = max(core_support / 2, tree.min_documents)
        template = " ".join(
            token if n >= min_support else "<*>" for token, n in zip(tokens, counts)
        )
        return (
            template
            if core_support >= tree.min_documents and any(map(str.isalpha, template))
            else None
        )

    def is_boilerplate(text, n, line):
        return bool(get_shape(line)) and (
            (text, n) in passage_lines
            or len(texts_by_template[infer_template(get_shape(line))])
            >= tree.min_documents
        )

    shapes = {
        (text, get_shape(line))
        for _, text in rows
        for line in text.split("\n")
        if get_shape(line)
    }
    field_counts = Counter(k for _, tokens in shapes for k in get_field_keys(tokens))
    texts_by_template = defaultdict(set)
    for text, tokens in shapes:
        texts_by_template[infer_template(tokens)].add(text)
    texts_by_template[None], passage_lines = set(), reference_passage_lines(rows, tree)
    return sort_rows(
        (doc_id, "\n".join(content_lines), text.count("\n") + 1 - len(content_lines))
        for doc_id, text in rows
        for lines in [enumerate(text.split("\n"))]
        for content_lines in [
            [line for n, line in lines if not is_boilerplate(text, n, line)]
        ]
    )


def test_query_matches_python_reference(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_root / "sf0.01", "documents")
    ]
    expected = reference_stripped_rows(rows, TemplateTree())
    assert (
        collect_rows(queries.without_template_lines(spark, data_root / "sf0.01"))
        == expected
    )
    assert sum(num_dropped for _, _, num_dropped in expected) > 100


def test_replaces_variable_fields_with_wildcards(spark):
    rng = random.Random(0)
    texts = [
        f"Posted by {name} on  2025-03-{n:02} in the forum\r\n"
        f"{' '.join(random_words(rng, 8))}\n\n{n} {n}\n"
        f"Posted by {' '.join(random_words(rng, 6))}\nWrite to {name}@example.org"
        for n, name in enumerate(random_words(rng, 12))
    ]
    duplicate_text = "Many copies\nof one text"
    result = find_recurring_lines(
        documents(spark, enumerate([*texts, *[duplicate_text] * 20]))
    )
    assert Counter(collect_rows(result, "line_no", "template", "documents")) == {
        (0, "Posted by <*> on <*> in the forum", 12): 12,
        (5, "Write to <*>", 12): 12,
    }


@pytest.mark.parametrize(("small", "split_lines"), [(512, 0), (12, 30), (1, 52)])
def test_only_large_leaves_are_exploded_into_token_rows(
    spark, monkeypatch, small, split_lines
):
    rng = random.Random(0)
    original_fn = line_templates._supported_in_large_leaves
    row_counts = []

    def spy_large_leaves(keyed_df, min_support):
        row_counts.append(keyed_df.count())
        return original_fn(keyed_df, min_support)

    monkeypatch.setattr(line_templates, "_supported_in_large_leaves", spy_large_leaves)
    monkeypatch.setattr(line_templates, "_SMALL_LEAF_SHAPES", small)
    body = random_words(rng, 40)
    texts = [f"Posted by {name} in the forum" for name in random_words(rng, 10)]
    texts += [f"It was {' '.join(random_words(rng, 20))}" for _ in range(12)]
    texts += [
        " ".join([*body[:9], word, *body[9:]]) for word in random_words(rng, 30, size=8)
    ]
    result = find_recurring_lines(documents(spark, enumerate(texts)))
    assert Counter(collect_rows(result, "template")) == {
        ("Posted by <*> in the forum",): 10,
        (" ".join([*body[:9], "<*>", *body[9:]]),): 30,
    }
    assert row_counts == [split_lines]


@pytest.mark.parametrize("keep_first", [False, True])
def test_strips_long_passages_shared_by_at_least_two_distinct_texts(spark, keep_first):
    rng, rows, expected = random.Random(0), [], []

    def make_line(num_words):
        return " ".join(random_words(rng, num_words))

    def add_docs_with_passage(lines, num_docs, is_recurring):
        for n in range(num_docs):
            head = make_line(9)
            tail = make_line(9)
            blank_lines = [""] * (n % 2)
            text = "\n".join([head, lines[0] + " " * n, *blank_lines, *lines[1:], tail])
            should_strip = is_recurring and not (keep_first and n == 0)
            expected.append(
                (
                    len(rows),
                    "\n".join([head, *blank_lines, tail]) if should_strip else text,
                )
            )
            rows.append((len(rows), text))

    for num_docs in (2, 3, 9):
        for line_lengths in (
            [51],
            [17, 17, 17],
            [3, 60, 2, 4],
            [1] * 70,
            [50],
            [25, 25],
        ):
            add_docs_with_passage(
                list(map(make_line, line_lengths)), num_docs, sum(line_lengths) > 50
            )
    add_docs_with_passage(["漢字" * 26], 2, True)
    duplicates = list(enumerate([make_line(80)] * 3, len(rows)))
    stripped = strip_recurring_lines(
        documents(spark, rows + duplicates), keep_first=keep_first
    )
    assert collect_rows(stripped) == sort_rows(expected + duplicates)


def test_ignores_lines_repeated_only_within_a_near_duplicate_class(spark):
    rng = random.Random(0)
    body = " ".join(random_words(rng, 40))
    near_duplicates = [f"{body}\n{word}\nRead more" for word in random_words(rng, 12)]
    unrelated = [f"{' '.join(random_words(rng, 40))}\nRead more" for _ in range(30)]
    docs = documents(spark, enumerate(near_duplicates + unrelated))
    classes = docs.selectExpr("doc_id", "if(doc_id < 12, 0, doc_id) AS class_id")
    result = find_recurring_lines(docs, classes=classes)
    assert Counter(collect_rows(result, "template")) == {("Read more",): 42}


def test_only_full_line_matches_are_protected(spark):
    question = "Which of these is a prime?"
    footer = "Which of our plans suits you?"
    docs = documents(spark, [(n, f"{n}\n{question}\n{footer}") for n in range(12)])
    result = find_recurring_lines(
        docs, protected=documents(spark, [(1, f"Choose.\n {question}\r")])
    )
    assert Counter(collect_rows(result, "template")) == {(footer,): 12}


def test_keep_first_preserves_first_occurrence_and_edge_case_rows(spark):
    many_lines = "\n".join(["Read more", ""] * 20_000)
    rows = [(100, "Read more\nb\nRead more"), (101, "Read more"), (102, many_lines)]
    rows += [(103, "c\nRead more"), (103, "c\nRead more"), (103, "Read less\nd")]
    docs = support.with_clashing_columns(
        documents(spark, support.EDGE_CASE_ROWS + rows)
    )
    stripped = strip_recurring_lines(
        docs, TemplateTree(min_documents=3), keep_first=True
    )
    expected = [
        (100, "Read more\nb"),
        (101, ""),
        (102, "\n" * 19_999),
        *[(103, "c")] * 2,
        rows[-1],
    ]
    assert support.assert_passed_through(stripped, docs) == sort_rows(
        support.NON_NULL_ID_ROWS + expected
    )


def test_empty_input_returns_no_rows(spark):
    assert strip_recurring_lines(documents(spark, [])).isEmpty()


def test_rejects_min_documents_of_one():
    with pytest.raises(ValueError, match="min_documents=1"):
        TemplateTree(min_documents=1)
