"""Tests for quality metrics against Python and SQL references, and for rule ordering and short-circuiting."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlens.llm import jobs, quality_rules
from adlens.llm.quality_rules import (
    MEASURES,
    Rule,
    RuleProfile,
    apply_quality_rules,
    profile_rules,
)
from adlens.llm.statements import RULE_VERDICTS_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    documents,
    generate_text,
    run_sql,
    split,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dict

WORDS = generate_text("clean", 120).split()

# Synthetic low-quality texts, each keyed by the only rule it fails.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:49]),
    "repeated_words": " ".join(WORDS[:40] * 3),
    "symbols": "### ".join(WORDS),
    "shouting": "!! ".join(WORDS).upper(),
    "mostly_digits": " ".join(str(7919 * n) for n in range(80)),
    "repeated_lines": "\n".join(
        ["a", "b", "c", "a", "c", "b", "b", "a", "a", " ".join(WORDS)]
    ),
    "word_length": " ".join(word * 9 for word in WORDS),
}


def counts_of(text: str | None) -> tuple[int, ...]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_job_metrics_match_python_and_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        " ".join(WORDS[:50]),
        " ".join(WORDS[:20] * 2 + WORDS[30:70]),
    ]
    texts += [
        "".join(rng.choices("ab😀#  \n\r", k=rng.randrange(300))) for _ in range(100)
    ]
    texts += ["a a a", "a a a a", generate_text("very long", 150_000)]
    docs_df = documents(spark, enumerate(texts))
    result_df = jobs.quality_rules(
        spark, write_data_dir(tmp_path, documents=with_conflicting_columns(docs_df))
    )
    assert collect_as_dict(result_df, *result_df.columns[:6]) == dict(
        enumerate(map(counts_of, texts))
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    exclude_longest = F.col("doc_id") < len(texts) - 1
    assert_same_rows(
        result_df.filter(exclude_longest),
        run_sql(RULE_VERDICTS_SQL, documents=docs_df.filter(exclude_longest)),
    )


def test_each_rule_rejects_low_quality_text_and_keeps_clean_text(spark):
    rows = [
        *enumerate(LOW_QUALITY_TEXTS.values()),
        *[(None, " ".join(WORDS))] * 2,
        (99, None),
    ]
    result_rows = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = [
        *enumerate(LOW_QUALITY_TEXTS),
        (None, None),
        (None, None),
        (99, "too_short"),
    ]
    assert Counter((row.doc_id, row.rejected_by) for row in result_rows) == Counter(
        expected
    )
    assert all(
        row.kept == (row.rejected_by is None) and row.n_words == "extra"
        for row in result_rows
    )


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    rules = [
        Rule(name, lambda doc: F.lit(False))
        for name in ("useless", "dear", "shadowed", "cheap")
    ]
    profile = RuleProfile(
        seconds={"useless": 3, "dear": 20, "shadowed": 1.1, "cheap": 1},
        failures={
            frozenset({"cheap", "shadowed"}): 10,
            frozenset({"dear"}): 30,
            frozenset(): 60,
        },
    )
    assert [rule.name for rule in profile.order(rules)] == [
        "cheap",
        "dear",
        "shadowed",
        "useless",
    ]


def test_profiling_measures_cost_and_selectivity(spark):
    slow_rule = Rule(
        "slow",
        lambda doc: F.exists(
            F.sequence(F.length(doc["text"]), F.lit(200_000)), lambda n: n < 0
        ),
    )
    quick_rule = Rule("quick", lambda doc: F.length(doc["text"]) < 25)
    profile = profile_rules(
        documents(spark, [(n, "x" * n) for n in range(100)]), [slow_rule, quick_rule]
    )
    assert profile.failures == {frozenset({"quick"}): 25, frozenset(): 75}
    assert profile.seconds["slow"] > profile.seconds["quick"]


def test_rejection_short_circuits_later_rules(spark, monkeypatch):
    monkeypatch.setitem(
        MEASURES,
        "fragile",
        lambda text: F.when(text == "", F.raise_error("reached")).otherwise(1),
    )
    monkeypatch.setattr(
        quality_rules,
        "profile_rules",
        lambda *_: RuleProfile({"empty": 1, "later": 2}, {}),
    )
    rules = [
        Rule("later", lambda doc: doc["fragile"] > doc["fragile"] + 1),
        Rule("empty", lambda doc: doc["text"] == ""),
    ]
    valid_df = apply_quality_rules(
        documents(spark, enumerate(["", "text"])), rules
    ).filter("kept")
    assert [row.doc_id for row in valid_df.collect()] == [1]


@pytest.mark.parametrize("rules", [quality_rules.BASE_RULES, ()])
def test_empty_input_returns_no_rows(spark, rules):
    assert apply_quality_rules(documents(spark, []), rules).collect() == []
