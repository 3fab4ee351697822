"""Edge-case test data generators. All sources, replies and corrupted content are synthetic."""

import random

from slowspot.vocabulary import DEFAULT_GUIDANCE
from tests.builders import (
    timestamp_at,
    call,
    encode_base64,
    make_export,
    notebook,
    result,
    workspace_object,
)

SMALL_TABLES = {"dim", "db.dim", "zero"}
PARTITIONED = {"facts": "dt", "db.dim": "Load.Day"}
TABLE_META = [
    {"table_name": "dim", "size_bytes": 10 * 2**20 - 1},
    {"table_name": "zero", "size_bytes": 0},
    {"table_name": "at_limit", "size_bytes": 10 * 2**20},
    {"table_name": "db.dim", "size_bytes": 5, "partition_column": "Load.Day"},
    {"table_name": "facts", "partition_column": "dt"},
]

_STATEMENTS = [
    *("", " \t", "x = 1", "x = 1\r", "é = '😀'  # y", "s = '{code} {language} $1 \\0'"),
    *(
        "a.collect()",
        "a.limit(5).collect()",
        "b.limit(50)",
        " .collect()",
        "a.limit(n).collect()",
    ),
    *(
        "a.toPandas(); a.toPandas()",
        ".toPandas()",
        "c.Collect()",
        "x = 1  # b.collect()",
    ),
    *(
        "@udf",
        "@udf(T)",
        "@udfs",
        "@udfé",
        "pandas_udf(f)",
        "éudf(f)",
        "spark.udf.register(f)",
    ),
    *(
        "SELECT * FROM t",
        "select",
        "  * FROM t",
        "select t.*",
        "preselect *",
        "a.SELECT('*')",
    ),
    *(
        "a.crossJoin(b)",
        "CROSS",
        "JOIN b",
        "across join",
        "cross joins",
        "écross joiné",
    ),
    *(
        "a.count(); a.show(3)",
        "a.cache()",
        "b.count()",
        "b.count(1)",
        "éb.show(",
        "c.persist(",
    ),
    *("q.b.show(x.show(", "b.unpersist()", ".show(); .show()"),
    *('a.join(spark.table("dim"))', "a.join( spark.table('DB.DIM'), k)", "a.join("),
    *(
        '  spark.table("zero"),',
        'a.join(spark.table("dbxdim"))',
        'a.join(spark.table("at_limit"))',
    ),
    *(
        'a.join(broadcast(spark.table("dim")))',
        'spark.table("Facts")',
        'spark.table("facts',
    ),
    *(
        "a.WHERE(DT > 1)",
        "dt.filter(x)",
        "a.filter(dts)",
        "unfilter dt",
        "where load.day",
    ),
    *("where loadxday", "from pyspark.sql.functions import broadcast", "```python"),
]
_DIRECTIVES = [
    *(
        " COMMAND ----------",
        " COMMAND ----------",
        " COMMAND ---------- ",
        " Notebook source",
    ),
    *(
        " MAGIC %md",
        " MAGIC %sql",
        " MAGIC",
        " MAGIC # MAGIC %md",
        " MAGIC # COMMAND ----------",
    ),
]
_INCLUDES = [
    *("./n1", "n2 $x=1", "  ../a/n3", '"./n4" x'),
    *("/w/a/n5", "/../w//a/./n6/", "../../../../w/a/n7"),
    *("n8", "n9", '""', "", '"open', "..", '"with space"', "n1\tx"),
]
_JSON_VALUES = [
    *('"SELECT_STAR"', '"CROSS_JOIN"', '"high"', '"low"'),
    *('"a \\"q\\" \\\\"', '"\\u00e9\\n}"', '""'),
    *('"null"', '"[]"', '"{}"', '"\\"x"', "null", "true", "12", "2.5", "{}", "[]"),
    *('["a", "b\\"c", ""]', '{"z": 1, "a": [null, "é"]}'),
]
_SEVERITIES = [
    *("1", "3", "6", "7", "9", "10", "15", "0", "-2"),
    *("7.9", "-0.5", "4.0", "1e1", '"8"', '" +07 "'),
    *("2147483647", "2147483647.5", "-2147483648"),
]
_BAD_SEVERITIES = [
    *("2147483648", '"-2147483649"', "1e999", '"7.5"', '"8\\n"', '"٣"', "[4]"),
    *_JSON_VALUES,
]
_WRAPPERS = ["%s", "%s", "%s", "```json\n%s\n```", "Sure } here:\n%s\nBye {"]
_MALFORMED_WRAPPERS = [
    *("%s {}", "%s,{}", "%s] {}", '%s,{"end":1}]{}', "{%s}", "{'a':%s}", '{"a":%s,}'),
    *(
        '{"a":NaN,"b":%s}',
        '{"a":"raw\nbreak","b":%s}',
        '{"a":01,"b":%s}',
        '{"a":"\\x","b":%s}',
    ),
]


def source(rng: random.Random) -> str:
    def random_line() -> str:
        prefix, statement = rng.choice(["#", "--", "//"]), rng.choice(_STATEMENTS)
        return rng.choices(
            [
                statement,
                statement + rng.choice(_STATEMENTS),
                rng.choice(
                    [f"{prefix} ", f" \t{prefix}", f"{prefix} MAGIC ", "\ufeff# "]
                )
                + statement,
                prefix + rng.choice(_DIRECTIVES),
                f"{prefix} MAGIC %run {rng.choice(_INCLUDES)}",
            ],
            weights=[10, 2, 4, 3, 2],
        )[0]

    lines = ["# Notebook source"] * rng.randrange(2) + [
        random_line() for _ in range(rng.randrange(25))
    ]
    return (
        "".join(line + rng.choice(["\n", "\n", "\r\n"]) for line in lines)
        + random_line()
    )


def reply(rng: random.Random) -> str | None:
    def random_object(**factories) -> str:
        keys = [key for key in factories for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))]
        rng.shuffle(keys)
        return "{" + ",\n ".join(f'"{key}" : {factories[key]()}' for key in keys) + "}"

    def random_value() -> str:
        return rng.choice(_JSON_VALUES[:4] if rng.random() < 0.5 else _JSON_VALUES)

    def random_severity() -> str:
        return rng.choice(_SEVERITIES if rng.random() < 0.9 else _BAD_SEVERITIES)

    def random_issue() -> str:
        issue_json = random_object(
            category=random_value, description=random_value, severity=random_severity
        )
        return issue_json if rng.random() < 0.97 else random_value()

    def random_issues() -> str:
        issues_json = f"[{', '.join(random_issue() for _ in range(rng.randrange(4)))}]"
        return rng.choices(
            [issues_json, rng.choice(_JSON_VALUES), random_issue(), "{ }"],
            [20, 4, 1, 1],
        )[0]

    payload = random_object(
        issues=random_issues,
        reasoning=random_value,
        optimized_code=random_value,
        estimated_impact=random_value,
    )
    malformed = [
        rng.choice(_MALFORMED_WRAPPERS) % payload,
        payload[: rng.randrange(len(payload))],
        "No JSON.",
        None,
    ]
    return rng.choices([rng.choice(_WRAPPERS) % payload, *malformed], [40, 6, 2, 1, 1])[
        0
    ]


def random_export_content(rng: random.Random) -> str | None:
    valid = encode_base64(source(rng))
    noise = "".join(rng.choices("AQgw/+7t4vz8=== \n-é", k=rng.randrange(10)))
    options = [
        valid,
        f'"{valid[:7]}\r\n{valid[7:]}"',
        valid[:-1],
        valid + valid,
        noise,
        "/w==",
        "",
        None,
    ]
    return rng.choices(options, [12, 2, 1, 1, 3, 1, 1, 1])[0]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables, with cycles, ties, nulls, duplicate rows and skew on one path."""
    rng = random.Random(seed)
    folders = [
        "/w",
        "/w/a",
        "/w/a/deep",
        "/w/a_old",
        "/w/it's 100%",
        "/w/repo/in",
        "/out",
    ]
    paths = [f"/w/a/n{n}" for n in range(1, 10)]
    paths += [
        f"{folder}/{name}"
        for folder in [*folders, "/w/locked", "/w/repo", "/ghost"]
        for name in ("a_etl", "a_etl_test", "_A_ETL", "\uffee", "😀")
    ]
    objects = [workspace_object(folder, "DIRECTORY") for folder in folders]
    objects += [
        workspace_object(
            path, language=rng.choice(["PYTHON", "Python", "SQL ", "", None])
        )
        for path in paths
    ]
    objects += [
        workspace_object("/w/locked", "DIRECTORY", list_error="denied"),
        workspace_object("/w/repo", "REPO"),
        workspace_object("/w/file", "FILE", list_error="no folder"),
        workspace_object("/elsewhere/adopted", "DIRECTORY", parent_path="/w/a/deep"),
        workspace_object("no_slash", parent_path="/elsewhere/adopted"),
        workspace_object("/loop/x", "DIRECTORY", parent_path="/loop/y"),
        workspace_object("/loop/y", "DIRECTORY", parent_path="/loop/x"),
    ]
    roots = [
        "/w",
        "/w/a",
        "/w/a",
        "/w/locked",
        "/w/repo",
        "/ghost",
        "/missing",
        "/loop/x",
    ]
    paths += ["no_slash", "/gone", "//double/"]

    def random_path() -> str:
        return paths[0] if rng.random() < 1 / 3 else rng.choice(paths)

    def random_timestamp():
        return timestamp_at(rng.choice([0, 1, 3599, 3600, 3601, 7200, 86_399, 86_400]))

    def value_or_none(value):
        return value if rng.random() < 0.15 else None

    exports = [
        make_export(
            n,
            random_path(),
            content_b64=random_export_content(rng),
            error=value_or_none(""),
            exported_at=random_timestamp(),
        )
        for n in range(300)
    ]
    inventory = [
        notebook(
            random_path(),
            rng.choice([source(rng), source(rng), source(rng), "x = 1", ""]),
            notebook_id=f"{n:03x}",
            language=rng.choice(["python", "python", "sql"]),
            extracted_at=random_timestamp(),
        )
        for n in range(200)
    ]
    exports += [
        make_export(
            1000 + n,
            row["notebook_path"],
            row["code_content"],
            exported_at=timestamp_at(90_000),
        )
        for n, row in enumerate(inventory[:40])
    ]
    calls = [
        call(
            n,
            random_path(),
            reply(rng),
            notebook_id=f"{rng.choice([0, rng.randrange(220), rng.randrange(220)]):03x}",
            error=value_or_none(rng.choice(["busy", ""])),
            finish_reason=rng.choice(["stop", "length", "LENGTH", None]),
            prompt_tokens=rng.choice([None, 0, 100, 2**31 - 1]),
            completion_tokens=rng.choice([None, 0, 50]),
            latency_ms=value_or_none(n),
            replied_at=random_timestamp(),
        )
        for n in range(700)
    ]
    results = [
        result(
            random_path(),
            rng.choice([-1, 0, 3, 4, 6, 7, 15]),
            rng.choices(
                ["SELECT_STAR", "CROSS_JOIN", "cross_join", "", None],
                k=rng.randrange(4),
            ),
            notebook_id=f"old-{n}",
            estimated_impact=rng.choice(["unknown", "high", None]),
            reasoning=rng.choice(["Analysis failed", "", None]),
            optimized_code=rng.choice([source(rng), source(rng), " ", "", None]),
            analyzed_at=random_timestamp(),
        )
        for n in range(150)
    ]
    return {
        "workspace_objects": objects,
        "scan_roots": [
            {"root_id": n, "root_path": root} for n, root in enumerate(roots)
        ],
        "notebook_exports": exports + exports[::7],
        "notebooks_inventory": inventory,
        "model_replies": calls + calls[::7],
        "analysis_results": results,
        "table_meta": TABLE_META,
        "pattern_guidance": [
            {"pattern_name": name, "fix_guidance": guidance}
            for name, guidance in DEFAULT_GUIDANCE.items()
            if name != "OTHER"
        ],
        "prompt_templates": [
            {
                "template_name": "audit",
                "system_text": "{code}",
                "user_template": "{code}{{language}} {x} {code}",
            }
        ],
        "custom_rules": [
            {"rule_name": "maybe_empty", "rule_pattern": "1*", "severity": -1},
            {"rule_name": "word", "rule_pattern": r"(?i)\bjoin\b", "severity": 12},
            {"rule_name": "blank_line", "rule_pattern": r"\n\n", "severity": 1},
            {"rule_name": "malformed", "rule_pattern": "a(", "severity": 1},
            {"rule_name": "no_pattern", "severity": 1},
            {"rule_name": "no_severity", "rule_pattern": "x"},
        ],
    }
