"""Tests for the rule-based audit, finding locations and the broadcast hint rewrite."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.functions.code_patterns import match_count
from slowspot.functions.regex_dialect import to_jvm_pattern
from slowspot.operators import code_search, patterns, rules
from slowspot.operators.table_facts import INLINE_TABLES
from slowspot.plans.aggregate import default_guidance
from slowspot.plans.analyze import all_rules
from slowspot.queries.rules import audit_with_rules, rewrite_small_table_joins
from tests import awkward, brute_force
from tests.builders import evaluate, make_df, notebook, read_rows, collect_rows

JOIN = 'a.join(spark.table("dim"))'
SOURCES = [
    f"{JOIN} # Notebook source",
    f"\ufeff# Notebook source\r\n{JOIN}\r",
    f"# {JOIN}\n# MAGIC a.join(\r\n# note\n\n# COMMAND ----------\n# MAGIC  spark.table('DIM'))",
    f"from pyspark.sql.functions import broadcast\r\n{JOIN}{JOIN}\n",
    f"{JOIN}\nfrom pyspark.sql.functions import broadcast\r",
    *(awkward.source(random.Random(seed)) for seed in range(3000)),
]


@pytest.fixture(scope="module")
def inventory(spark):
    return make_df(
        spark, schemas.INVENTORY, (notebook(str(n), s) for n, s in enumerate(SOURCES))
    )


@pytest.fixture(scope="module")
def table_meta(spark):
    return make_df(spark, schemas.TABLE_META, awkward.TABLE_META)


def audit_source(spark, table_meta, source):
    notebooks_df = make_df(spark, schemas.INVENTORY, [notebook("/n", source)])
    return rules.audit(notebooks_df, all_rules(None), table_meta).first()


@pytest.mark.parametrize(
    "padding", [0, INLINE_TABLES], ids=["inlined catalog", "joined catalog"]
)
def test_findings_match_brute_force(spark, inventory, padding):
    unused_tables = [
        {"table_name": f"unused{n}", "size_bytes": 1} for n in range(padding)
    ]
    table_meta = make_df(spark, schemas.TABLE_META, awkward.TABLE_META + unused_tables)
    findings_df = rules.detect(inventory, rules.BUILT_IN_RULES, table_meta)
    counts_by_source = defaultdict(Counter)
    for path, category, count in collect_rows(
        findings_df, "notebook_path", "category", "finding_count"
    ):
        counts_by_source[int(path)][category] = count

    assert len(sum(counts_by_source.values(), Counter())) == len(rules.BUILT_IN_RULES)
    for n, source in enumerate(SOURCES):
        assert counts_by_source[n] == brute_force.count_findings(
            source, awkward.SMALL_TABLES, awkward.PARTITIONED
        )


def test_locations_match_brute_force(inventory):
    expected = Counter(
        (f"id:{n}", line.line_no, category, str(n), line.cell_no, line.text)
        for n, source in enumerate(SOURCES)
        for category, line in brute_force.locate_findings(source)
    )
    locations = collect_rows(code_search.finding_locations(inventory))
    assert {row[:-1]: row[-1] for row in locations} == expected


def test_every_category_is_scored_listed_and_described(spark, table_meta):
    source = (
        "out.coalesce(1)\nx.crossJoin(y)\nb.count(); b.show()\n"
        "spark.table('facts')\nSELECT * FROM t\n"
        f"{JOIN}\nf = udf(g)\np.toPandas()\nq.collect()\nr.collect()"
    )
    result = audit_source(spark, table_meta, source)
    ordered_categories = [rule.category for rule in rules.BUILT_IN_RULES] + ["OTHER"]
    assert result.issue_categories == ["COLLECT_ANTIPATTERN", *ordered_categories]
    assert (result.severity_score, result.estimated_impact) == (9, "high")
    assert all(category in result.reasoning for category in ordered_categories)
    assert result.optimized_code == brute_force.add_broadcast_hints(
        source, awkward.SMALL_TABLES
    )


def test_synthetic_findings_produce_expected_priorities(spark, table_meta):
    snippets_by_divisor = {
        3: "rows = df.collect()",
        9: "more = df2.collect()",
        5: "pdf = df3.toPandas()",
        7: "f = udf(lambda x: x)",
        11: JOIN,
        4: 'q = spark.sql("SELECT * FROM region")',
        13: 'e = spark.table("facts")',
        17: "base.count(); base.show()",
        19: "x = a.crossJoin(b)",
        23: "one = out.coalesce(1)",
    }
    rows = (
        notebook(
            str(n),
            "\n".join(
                line
                for divisor, line in snippets_by_divisor.items()
                if n % divisor == 0
            ),
        )
        for n in range(1000)
    )
    results_df = rules.audit(
        make_df(spark, schemas.INVENTORY, rows), all_rules(None), table_meta
    )
    with_guidance_df = patterns.with_guidance(
        patterns.pattern_totals(results_df), default_guidance(spark)
    )
    assert [
        row[:4] for row in patterns.priority_matrix(with_guidance_df).collect()
    ] == [
        ("CROSS_JOIN", 53, 9.0, "HIGH"),
        ("COLLECT_ANTIPATTERN", 446, 8.05, "HIGH"),
        ("TOPANDAS_ANTIPATTERN", 200, 7.43, "HIGH"),
        ("NO_PARTITION_FILTER", 77, 6.95, "MEDIUM"),
        ("PYTHON_UDF", 143, 6.92, "MEDIUM"),
        ("MISSING_BROADCAST", 91, 6.54, "MEDIUM"),
        ("MISSING_CACHE", 59, 6.29, "MEDIUM"),
        ("OTHER", 44, 5.84, "MEDIUM"),
        ("SELECT_STAR", 250, 5.8, "MEDIUM"),
    ]


def test_safe_code_produces_no_false_positives(spark, table_meta):
    source = """# old = df.collect()
top = a.limit(10).collect()
few = b.limit(10)
    .toPandas()
g = pandas_udf(h)
k = c.join(broadcast(spark.table("dim")), "k")
o = spark.table("facts").filter("dt > d")
n = spark.sql("SELECT COUNT(*) FROM t")
hot.cache(); hot.count(); hot.show()
s = ",".join(names)"""
    assert audit_source(spark, table_meta, source)[2:] == (
        0,
        "low",
        [],
        "No rule fired.",
        "",
    )


def test_large_source_is_audited_without_truncation(spark, table_meta):
    cell_template = "v{}.show(); spark.table('facts')\n# COMMAND ----------\n"
    filler = "".join(map(cell_template.format, range(20_000)))
    source = f"{filler}{'w' * 200_000} {' ' * 200_000}\nv7.count()\nwhere dt\n{JOIN}"
    result = audit_source(spark, table_meta, source)
    assert result.issue_categories == ["MISSING_BROADCAST", "MISSING_CACHE"]
    assert result.optimized_code == brute_force.add_broadcast_hints(
        source, awkward.SMALL_TABLES
    )


def test_rewrites_match_brute_force_and_resolve_findings(inventory, table_meta):
    rewritten_df = rules.rewrite_small_table_joins(inventory, table_meta)
    expected = {
        str(n): brute_force.add_broadcast_hints(s, awkward.SMALL_TABLES)
        for n, s in enumerate(SOURCES)
    }
    actual = dict(collect_rows(rewritten_df, "notebook_path", "optimized_code"))
    assert actual == {path: code for path, code in expected.items() if code}

    fixed_inventory_df = rewritten_df.withColumnRenamed(
        "optimized_code", "code_content"
    )
    assert rules.detect(
        fixed_inventory_df, [rules.MISSING_BROADCAST], table_meta
    ).isEmpty()


def test_rewrites_of_generated_notebooks_match_brute_force(spark, data_root):
    folder = data_root / "sf0.01"
    table_sizes = {
        row["table_name"]: row["size_bytes"] for row in read_rows(folder, "table_meta")
    }
    small_tables = {
        name
        for name, size in table_sizes.items()
        if size is not None and size < 10 * 2**20
    }
    expected = [
        (
            row["notebook_id"],
            count,
            brute_force.add_broadcast_hints(row["code_content"], small_tables),
        )
        for row in read_rows(folder, "notebooks_inventory")
        if row["language"] == "python"
        for counts in [
            brute_force.count_findings(row["code_content"], small_tables, {})
        ]
        if (count := counts["MISSING_BROADCAST"])
    ]
    rewritten_df = rewrite_small_table_joins(spark, str(folder)).drop("notebook_path")
    assert expected and collect_rows(rewritten_df) == sorted(expected, key=repr)

    audited_df = audit_with_rules(spark, str(folder)).where("optimized_code <> ''")
    columns = ("notebook_id", "optimized_code")
    assert collect_rows(audited_df, *columns) == collect_rows(rewritten_df, *columns)


def test_empty_partition_column_name_still_requires_filter(spark):
    table_meta = make_df(
        spark, schemas.TABLE_META, [{"table_name": "t", "partition_column": ""}]
    )
    result = audit_source(spark, table_meta, "spark.table('t')")
    assert result.issue_categories == ["NO_PARTITION_FILTER"]


def test_table_rules_require_table_metadata(inventory):
    with pytest.raises(ValueError, match="table_meta"):
        rules.detect(inventory, [rules.MISSING_BROADCAST])


def test_invalid_custom_rules_are_reported(spark):
    custom_rules_df = make_df(
        spark, schemas.CUSTOM_RULES, awkward.tables()["custom_rules"]
    )
    validation = rules.validate_custom_rules(custom_rules_df)
    assert [rule.name for rule in validation.usable] == [
        "blank_line",
        "maybe_empty",
        "word",
    ]
    assert validation.skipped == {
        "malformed": "malformed pattern: Unclosed group",
        "no_pattern": "no pattern",
        "no_severity": "no severity",
    }
    usage_df = rules.custom_rule_usage(
        make_df(spark, schemas.INVENTORY), custom_rules_df
    ).dropna()
    assert dict(collect_rows(usage_df, "rule_name", "skipped")) == validation.skipped


def count_custom_findings(spark, source, rule_patterns):
    rows = (
        {"rule_name": pattern, "rule_pattern": pattern, "severity": 1}
        for pattern in rule_patterns
    )
    validation = rules.validate_custom_rules(make_df(spark, schemas.CUSTOM_RULES, rows))
    findings_df = rules.detect(
        make_df(spark, schemas.INVENTORY, [notebook("/n", source)]), validation.usable
    )
    return (
        dict(collect_rows(findings_df, "rule_name", "finding_count"))
        | validation.skipped
    )


def test_large_custom_rule_set_is_applied(spark):
    counts = count_custom_findings(
        spark, "f1() f9999() f9999()", (rf"f{n}\(" for n in range(10_001))
    )
    assert counts == {r"f1\(": 1, r"f9999\(": 2}


def test_repeated_groups_match_across_long_source(spark):
    source = "spark.table(" + "word \n" * 17_000 + ".write; spark.table(x).write"
    rule_patterns = [r"spark\.table\((.|\n)*\.write", r"(?:\s|\w)*"]
    rule_patterns += [r"\((.|\n)+?\.write", r"(\w+ \n){2,}"]
    assert count_custom_findings(spark, source, rule_patterns) == {
        pattern: sum(bool(match[0]) for match in re.finditer(pattern, source))
        for pattern in rule_patterns
    }


def test_handles_perl_regex_syntax_unsupported_by_jvm(spark):
    expected = {
        r"[[:^alpha:]]": 6,
        r"[^[:^digit:]]": 1,
        r"(\w)\g1": 2,
        r"(?<c>\w)\g{c}\Q (\E": 1,
        r"x\K\d": 1,
        r"(\()?\w\w(?(1)\))": 3,
    }
    assert count_custom_findings(spark, "aa (bb) x1!", expected) == expected
    (skip_reason,) = count_custom_findings(
        spark, "a", [r"(\p{javaLowerCase}|x)+"]
    ).values()
    assert skip_reason.startswith("unsupported pattern")


def test_broadcast_import_is_inserted_after_custom_header(spark, table_meta):
    notebooks_df = make_df(
        spark, schemas.INVENTORY, [notebook("/n", f"# Our (own) source\n{JOIN}")]
    )
    audit_rules = [*rules.BUILT_IN_RULES, rules.custom_rule("repeats", r"(j|o)+in", 1)]
    result = rules.audit(
        notebooks_df, audit_rules, table_meta, header="(own) source"
    ).first()
    assert result.optimized_code.startswith("# Our (own) source\nfrom pyspark")
    assert result.issue_categories == ["MISSING_BROADCAST", "OTHER"]


@pytest.mark.parametrize(
    "pattern",
    [
        *(
            r"\bab\b",
            r"\Bb",
            r"a.b",
            r"(?m)b$",
            r"(?m)^a",
            r"(?i)É|AB",
            r"\w+",
            r"\\b",
            r"[\b]",
        ),
        *(
            r"(?P<first_one>a)(?P=first_one)",
            r"a{",
            r"a{2}",
            r"ba{,1}",
            r"[]a]",
            r"[a[]",
            r"x*",
        ),
        *(
            r"a(?#remark)b",
            r"[^]a]",
            r"\bab?",
            r"\bx?a",
            r"\ba{2}",
            r"(?<=\ba)b",
            r"(?i)\bAB",
        ),
    ],
)
def test_custom_patterns_match_python_regex_semantics(spark, pattern):
    texts = [
        "ab",
        "éabé",
        "a\rb a b",
        "b\r\na",
        "aab baa",
        "a{ [ ] \\b \b",
        "É é",
        "b\x85a",
    ]
    counts = evaluate(spark, match_count(F.col("text"), to_jvm_pattern(pattern)), texts)
    assert counts == [
        sum(bool(match[0]) for match in re.finditer(pattern, text, re.ASCII))
        for text in texts
    ]


def test_translates_posix_classes_and_quoted_literals(spark):
    pattern = to_jvm_pattern(r"[[:upper:][:digit:]&]+\Q\b[\E")
    assert evaluate(
        spark, match_count(F.col("text"), pattern), [r"A1&\b[", r"u:\b["]
    ) == [1, 0]
