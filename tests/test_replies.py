"""Tests for parsing, scoring and validating model replies. All replies are synthetic."""

import random

import pytest

from slowspot import schemas
from slowspot.operators import replies
from slowspot.plans.aggregate import default_guidance
from slowspot.vocabulary import CATEGORIES
from tests import awkward, brute_force
from tests.brute_force import FAILED_VERDICT
from tests.builders import call, make_df, make_reply, collect_rows

FULL_REPLY = make_reply(
    ("CROSS_JOIN", 9),
    ("SELECT_STAR", 3),
    reasoning="r",
    optimized_code="x = {}",
    estimated_impact="high",
)
FULL_VERDICT = (9, "high", ["CROSS_JOIN", "SELECT_STAR"], "r", "x = {}")
CASES = {
    FULL_REPLY: FULL_VERDICT,
    f"Here:\n```json\n{FULL_REPLY}\n```\nDone.": FULL_VERDICT,
    "{}": (0, "medium", [], "", ""),
    '{"issues":[{}]}': (0, "medium", ["OTHER"], "", ""),
    '{"issues":{}}': (0, "medium", [], "", ""),
    '{"issues":""}': (0, "medium", [], "", ""),
    '{"issues":null,"issues":[],"reasoning":["a", 1]}': (
        0,
        "medium",
        [],
        '["a",1]',
        "",
    ),
    '{"\\u0069ssues":[{"severity":7.5}]}': (7, "medium", ["OTHER"], "", ""),
    make_reply(("A", " 8 ")): (8, "medium", ["A"], "", ""),
    make_reply(("A", 4), ("A", 6)): (6, "medium", ["A", "A"], "", ""),
    make_reply(("B", 15)): (15, "medium", ["B"], "", ""),
    make_reply(("B", -2)): (0, "medium", ["B"], "", ""),
    make_reply((None, 3), estimated_impact=None): (3, None, [None], "", ""),
    make_reply(("A", 9), ("B", "high")): FAILED_VERDICT,
    make_reply(("A", "7.5")): FAILED_VERDICT,
    make_reply(("A", None)): FAILED_VERDICT,
    make_reply(("A", True)): FAILED_VERDICT,
    '{"issues":null}': FAILED_VERDICT,
    '{"issues":"[]"}': FAILED_VERDICT,
    '{"issues":[1]}': FAILED_VERDICT,
    '{"issues":{"severity":1}}': FAILED_VERDICT,
    '{"issues":[{"severity":5}],"optimized_code":"x =': FAILED_VERDICT,
    '{"a":1} and {"b":2}': FAILED_VERDICT,
    "{'issues':[]}": FAILED_VERDICT,
    "No problems found.": FAILED_VERDICT,
    None: FAILED_VERDICT,
}
REPLIES = [*CASES, *(awkward.reply(random.Random(seed)) for seed in range(5000))]


def make_calls_df(spark, texts):
    return make_df(
        spark, schemas.REPLIES, (call(n, "/n", text) for n, text in enumerate(texts))
    )


def parse_verdicts(spark, texts):
    verdicts = replies.with_verdicts(make_calls_df(spark, texts))
    return [
        row[1:]
        for row in sorted(collect_rows(verdicts, "call_id", *schemas.VERDICT_COLUMNS))
    ]


def test_known_replies(spark):
    assert parse_verdicts(spark, CASES) == list(CASES.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_verdicts_match_brute_force(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    for reply, verdict in zip(REPLIES, parse_verdicts(session, REPLIES), strict=True):
        assert verdict == brute_force.verdict(reply), reply


def test_call_error_produces_failed_verdict_regardless_of_reply(spark):
    calls = make_df(spark, schemas.REPLIES, [call(1, "/n", FULL_REPLY, error="")])
    assert collect_rows(replies.with_verdicts(calls), *schemas.VERDICT_COLUMNS) == [
        FAILED_VERDICT
    ]


def test_large_replies_are_parsed_without_truncation(spark):
    code = 'say("\\n")\n' * 300_000
    texts = [
        make_reply(optimized_code=code),
        "{" * 500_000,
        '{"a":"' + '\\"' * 500_000 + "}",
    ]
    assert parse_verdicts(spark, texts) == [
        (0, "medium", [], "", code),
        FAILED_VERDICT,
        FAILED_VERDICT,
    ]


def test_numbers_overflowing_double_are_not_treated_as_strings(spark):
    values = ["1e400", '[-1e400,"Infinity"]', r'"Infinity\""']
    verdicts = replies.with_verdicts(
        make_calls_df(spark, [f'{{"reasoning": {v}}}' for v in values])
    )
    actual = {reasoning for (reasoning,) in collect_rows(verdicts, "reasoning")}
    assert actual == {"Infinity", '[-Infinity,"Infinity"]', 'Infinity"'}


def test_only_strict_json_is_extracted(spark):
    extracted_df = replies.extract_json(make_calls_df(spark, REPLIES))
    for reply, status, payload in collect_rows(
        extracted_df, "reply", "status", "payload"
    ):
        if brute_force.payload(reply) is None:
            assert status in ("no_json", "invalid_json") and payload is None, reply
        else:
            assert (status, payload) == (
                "ok",
                reply[reply.find("{") : reply.rfind("}") + 1],
            )


def test_violations_match_brute_force(spark):
    validated_df = replies.with_violations(
        make_calls_df(spark, REPLIES), default_guidance(spark)
    )
    for reply, violations in collect_rows(validated_df, "reply", "violations"):
        actual = {entry["violation"]: entry["occurrences"] for entry in violations}
        assert actual == brute_force.violations(reply, list(CATEGORIES)), reply
