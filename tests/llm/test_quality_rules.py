import random

from pyspark.sql.functions import col, isnull, lit, raise_error

from coppice.llm.measures import build_measures
from coppice.llm.quality_rules import (
    RULES,
    Rule,
    RuleProfile,
    apply_rules,
    order_rules,
    drop_rejected,
    first_rejecting_rule,
    profile_rules,
)
from coppice.llm.queries import BASE_MEASURES
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm import brute_force
from tests.llm.inventing import (
    DOCS_SCHEMA,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

# Synthetic low-quality texts, each violating exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 16)} {generate_text(3, 68)} {generate_text(2, 16)}",
    "many_symbols": " | ".join(words(4, 50)),
    "duplicate_lines": "\n".join(
        f"{generate_text(seed, 9)}\nmenu\nhome" for seed in range(10)
    ),
    "shouting": generate_text(5, 50).upper(),
    "few_letters": " ".join(map(str, range(1000, 1050))),
    "odd_word_length": " ".join(word * 6 for word in words(6, 50)),
}
CLEAN_TEXTS = [
    generate_text(7, 20),
    f"{generate_text(2, 15)} {generate_text(3, 70)} {generate_text(2, 15)}",
]


def test_measures_match_brute_force(frame):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a ", "b ", "a\n", "\n", " \n", "#<😀 ", "\r\n"]
    docs = edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n * 3))) for n in range(60)
    ]
    docs += [(100, "x " * 8), (101, "x " * 9)]
    conflicting_df = with_conflicting_columns(frame(DOCS_SCHEMA, docs)).withColumn(
        "N_WORDS", lit("?")
    )
    result_df = apply_rules(conflicting_df, report=BASE_MEASURES)
    expected = [
        (doc_id, *brute_force.base_quality_metrics(text)) for doc_id, text in docs
    ]
    assert_rows_equal(result_df.select("doc_id", *BASE_MEASURES), expected)
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_each_rule_rejects_violations_and_boundary_values_pass(frame):
    rows = [
        *LOW_QUALITY_TEXTS.items(),
        ("too_short", None),
        ("too_short", ""),
        *((None, text) for text in CLEAN_TEXTS),
    ]
    result_df = apply_rules(frame("expected string, text string", rows))
    assert_rows_equal(
        result_df.select("expected", "rejected_by", "kept"),
        [(name, name, name is None) for name, _ in rows],
    )


def test_drop_rejected_filters_rows_and_preserves_schema(frame):
    rows = [
        (1, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[0]),
        (None, CLEAN_TEXTS[1]),
        (2, None),
        *enumerate(LOW_QUALITY_TEXTS.values()),
    ]
    docs_df = with_conflicting_columns(frame(DOCS_SCHEMA, rows))
    valid_df = drop_rejected(docs_df)
    assert valid_df.dtypes == docs_df.dtypes
    assert_rows_equal(valid_df.select("doc_id", "text"), rows[:3])


def test_profile_rules_estimates_selectivity_and_cost(frame):
    docs_df = frame(
        DOCS_SCHEMA,
        [(n, generate_text(n, 3000) if n % 4 else "short") for n in range(200)],
    )
    too_short, repeated = profile_rules(docs_df, RULES[:2], report=["n_words"])
    assert (too_short.rejected_share, repeated.rejected_share) == (0.25, 0.0)
    assert 0 < too_short.nanoseconds < repeated.nanoseconds


def test_rules_are_ordered_by_rejection_rate_per_unit_cost():
    rule_stats = {
        "idle_and_dear": (0, 90),
        "dear": (0.5, 100),
        "idle": (0, 5),
        "cheap": (0.1, 10),
    }
    profiles = [
        RuleProfile(Rule(name, isnull), *stats) for name, stats in rule_stats.items()
    ]
    assert [rule.name for rule in order_rules(profiles)] == [
        "cheap",
        "dear",
        "idle",
        "idle_and_dear",
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule(
        "trap", lambda n_lines: raise_error(n_lines.cast("string")).isNull()
    )
    rejected_by = first_rejecting_rule(
        [RULES[0], raising_rule], build_measures(col("id").cast("string"))
    )
    assert_rows_equal(spark.range(2).select(rejected_by), [("too_short",)] * 2)


def test_handles_empty_input_and_empty_rule_list(frame):
    assert apply_rules(frame(DOCS_SCHEMA, [])).collect() == []
    assert_rows_equal(
        apply_rules(frame(DOCS_SCHEMA, [(1, None)]), rules=[]), [(1, None, None, True)]
    )
