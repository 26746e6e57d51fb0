"""Heuristic quality rules as a short-circuit cascade. Built-in functions only.

A document goes if any rule rejects it, so the order of the rules changes the cost and nothing else. Each rule is
timed on a sample, and those that reject most per unit of time come first. The cascade is one nested ``CASE``:
a document that a cheap rule rejects never pays for a dear one.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from inspect import signature

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    isnull,
    java_method,
    lit,
    when,
)

from coppice.functions.columns import let
from coppice.llm.corpus import text_or_empty
from coppice.llm.measures import Measures, build_measures
from coppice.support.scratch import materialize, scratch_scope

SAMPLE_ROWS = 500


@dataclass(frozen=True)
class Rule:
    """``condition`` says whether to reject. Its parameters are named after the measures that it needs."""

    name: str
    condition: Callable[..., Column]

    @property
    def needs(self) -> list[str]:
        return list(signature(self.condition).parameters)

    def rejects(self, measures: Measures) -> Column:
        return coalesce(
            self.condition(*(measures[name] for name in self.needs)), lit(False)
        )


@dataclass(frozen=True)
class RuleProfile:
    """What a rule did on the sample: the share of documents that it rejected, and its time for each."""

    rule: Rule
    rejected_share: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


BASE_RULES = (
    Rule("too_short", lambda n_words: n_words < 20),
    Rule(
        "repeated_passages",
        lambda n_repeat_words, n_words: 100 * n_repeat_words > 30 * n_words,
    ),
)
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda n_symbols, n_words: 100 * n_symbols > 10 * n_words),
    Rule(
        "duplicate_lines", lambda n_dup_lines, n_lines: 100 * n_dup_lines > 50 * n_lines
    ),
    Rule("shouting", lambda n_capitals, word_chars: 100 * n_capitals > 40 * word_chars),
    Rule(
        "few_letters", lambda n_letters, word_chars: 100 * n_letters < 50 * word_chars
    ),
    Rule(
        "odd_word_length",
        lambda word_chars, n_words: ~word_chars.between(2 * n_words, 15 * n_words),
    ),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the measures named in ``report`` to each row, replacing such columns.

    ``rejected_by`` is the first rule of the cascade to reject the row. Where several would, it depends on the measured
    order; ``kept`` never does. Texts are measured whole, however long, and a null text is an empty one, which is too
    short. Every row is judged alone, so ids, ties and repeated rows play no part. An empty table stays empty.
    """
    measured, measures = _with_measures(docs, report)
    rejected_by = first_rejecting_rule(
        order_rules(profile_rules(docs, rules, report, sample_rows)), measures
    )
    return measured.withColumn("rejected_by", rejected_by).withColumn(
        "kept", isnull("rejected_by")
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``docs`` with all its columns, without the rows that ``apply_rules`` rejects."""
    cascade = order_rules(profile_rules(docs, rules, sample_rows=sample_rows))
    return docs.where(
        isnull(first_rejecting_rule(cascade, build_measures(text_or_empty())))
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Run every rule on about ``sample_rows`` documents. Measures in ``report`` are taken anyway and cost nothing.

    The executor's clock is read just before and after each evaluation, so planning and scheduling do not count.
    """
    if not rules:
        return []
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample, measures = _with_measures(
        docs.select("text").sample(share, seed=0).repartition(1), report
    )

    def clock() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    with scratch_scope(docs.sparkSession):
        sample = materialize(sample, "sample")
        trials = (
            sample.select(lit(number), clock(), rule.rejects(measures), clock())
            for number, rule in enumerate(rules)
        )
        timed = reduce(DataFrame.union, trials).toDF(
            "rule", "before", "rejected", "after"
        )
        totals = timed.groupBy("rule").agg(
            avg(col("rejected").cast("int")), expr("avg(after - before)")
        )
        found = {
            number: (rejected, cost) for number, rejected, cost in totals.collect()
        }
    return [
        RuleProfile(rule, *found.get(number, (0.0, 0.0)))
        for number, rule in enumerate(rules)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """The rules by falling rejection per cost; those that rejected nothing follow, cheapest first."""
    ranked = sorted(
        profiles, key=lambda profile: (-profile.rejection_per_cost, profile.nanoseconds)
    )
    return [profile.rule for profile in ranked]


def first_rejecting_rule(
    rules: Sequence[Rule], measures: Measures, taken: Collection[str] = ()
) -> Column:
    """The name of the first rule that rejects a row, or null.

    Later rules are not evaluated. A measure is taken when the first rule needs it, and the later ones reuse it.
    """
    if not rules:
        return lit(None).cast("string")
    rule, *later = rules
    if name := next((name for name in rule.needs if name not in taken), None):
        return let(
            measures[name],
            lambda value: first_rejecting_rule(
                rules, measures | {name: value}, [*taken, name]
            ),
        )
    return when(rule.rejects(measures), rule.name).otherwise(
        first_rejecting_rule(later, measures, taken)
    )


def _with_measures(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, Measures]:
    """Add the reported measures as columns, and let rules read them there."""
    measures = build_measures(text_or_empty())
    measured = docs.withColumns({name: measures[name] for name in report})
    return measured, measures | {name: col(name) for name in report}
