"""Flags low-quality documents with a short-circuiting rule cascade built from native Spark expressions.

Each rule is profiled on a sample to measure its cost and the documents it rejects. The rules are then ordered by
rejections per unit cost and combined into one ``CASE`` expression, so evaluation stops at the first failed rule.
Rule order affects the reported rejection reason and the runtime, but never whether a document is kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.expressions import let
from adlens.llm.tasks import checkpoint
from adlens.llm.words import NOT_SPACE, extract_words

_WINDOW_WORDS = 3

# Timing differences below this many seconds are measurement noise.
_MIN_SECONDS = 0.005


def _filter_duplicate_elements(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""
    return let(
        sorted_array,
        lambda items: F.filter(
            items,
            lambda item, i: (key(item) == key(F.get(items, i - 1)))
            | (key(item) == key(F.get(items, i + 1))),
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Integers are cheap to sort, so n-grams are compared by hash first and strings are built only for matching hashes.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def materialize_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - _WINDOW_WORDS, F.lit(0)))
    packed_keys = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _filter_duplicate_elements(
        F.sort_array(packed_keys), lambda packed_key: F.shiftright(packed_key, 32)
    )
    repeats = _filter_duplicate_elements(
        F.sort_array(F.transform(candidates, materialize_ngram)),
        lambda ngram: ngram["window"],
    )
    word_positions = F.transform(
        repeats,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + _WINDOW_WORDS - 1),
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        F.sort_array(_non_blank_lines(text)),
        lambda lines: F.size(F.filter(lines, lambda x, i: x == F.get(lines, i - 1))),
    )


def _count_occurrences(text: Column, characters: str) -> Column:
    """Count all occurrences of the given ASCII characters."""
    stripped = text
    for character in characters:
        stripped = F.replace(stripped, F.lit(character))
    return F.octet_length(text) - F.octet_length(stripped)


# Counts available to rules, each defined as an expression over a non-null text column.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda text: F.size(extract_words(text)),
    "word_chars": lambda text: F.length(text) - _count_occurrences(text, " \t\n\v\f\r"),
    "n_symbols": lambda text: _count_occurrences(text, "#*$%&|<>"),
    "n_exclamations": lambda text: _count_occurrences(text, "!"),
    "n_digits": lambda text: _count_occurrences(text, "0123456789"),
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": lambda text: let(extract_words(text), _repeated_words),
}


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. ``rejects`` receives the ``MEASURES`` and ``text`` columns, keyed by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda doc: doc["n_words"] < 50),
    Rule("repeated_words", lambda doc: 2 * doc["n_repeat_words"] > doc["n_words"]),
)

RULES = (
    *BASE_RULES,
    Rule("symbols", lambda doc: 20 * doc["n_symbols"] > doc["word_chars"]),
    Rule("shouting", lambda doc: 10 * doc["n_exclamations"] > doc["word_chars"]),
    Rule("mostly_digits", lambda doc: 2 * doc["n_digits"] > doc["word_chars"]),
    Rule("repeated_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
    Rule(
        "word_length",
        lambda doc: ~F.try_divide(doc["word_chars"], doc["n_words"]).between(2, 20),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: runtime in seconds per rule and document count per set of failed rules."""

    seconds: Mapping[str, float]
    failures: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Order the rules greedily by the number of remaining documents they reject per unit cost."""
        ordered, pending, remaining_failures = [], list(rules), dict(self.failures)
        while pending:
            rejections = {
                rule: sum(
                    n for failed, n in remaining_failures.items() if rule.name in failed
                )
                for rule in pending
            }
            best = max(
                pending,
                key=lambda rule: (
                    rejections[rule] / self.seconds[rule.name],
                    -self.seconds[rule.name],
                ),
            )
            remaining_failures = {
                failed: n
                for failed, n in remaining_failures.items()
                if best.name not in failed
            }
            pending.remove(best)
            ordered.append(best)
        return ordered


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1000
) -> RuleProfile:
    """Profile each rule on a random sample of about ``sample_rows`` texts, excluding scan time from its cost."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = checkpoint(
        docs.selectExpr("string(text)").sample(fraction, seed=0).repartition(1)
    )
    measures = _build_measure_columns(F.col("text"))
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.rejects(measures), rule.name) for rule in rules))
    )
    failures = Counter(
        frozenset(row[0]) for row in sample.select(failed_rules).collect()
    )

    def time_predicate(predicate: Column) -> float:
        writer = sample.select(predicate).write.format("noop").mode("append")
        start = time.perf_counter()
        writer.save()
        return time.perf_counter() - start

    timings = {rule.name: time_predicate(rule.rejects(measures)) for rule in rules}
    scan_seconds = min([time_predicate(F.octet_length("text") > 0), *timings.values()])
    return RuleProfile(
        {
            name: elapsed - scan_seconds + _MIN_SECONDS
            for name, elapsed in timings.items()
        },
        failures,
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Add the columns ``kept`` and ``rejected_by`` (the first rule in the cascade that the document fails).

    The ``MEASURES`` listed in ``report`` are also added. They are computed for all documents and reused by the rules;
    other measures are computed only for documents that reach a rule that needs them.

    Null text is treated as empty, which the default rules reject as too short. Long texts are not truncated. A rule
    that evaluates to null passes. Each row is evaluated on its text alone, so nulls in other columns and duplicate rows
    have no effect. Existing columns with the output names are replaced, and empty input produces an empty result.
    """
    measures = _build_measure_columns(F.col("text"))
    docs_with_measures = docs.withColumns({name: measures[name] for name in report})
    measures |= {name: F.col(name) for name in report}
    cascade = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in profile_rules(docs, rules, sample_rows).order(rules):
        cascade = cascade.when(rule.rejects(measures), rule.name)
    # The lambda prevents Spark from hoisting a measure out of its branch or copying the branches into a filter.
    rejection_reason = let(F.lit(0), lambda _: cascade)
    return docs_with_measures.withColumn("rejected_by", rejection_reason).withColumn(
        "kept", F.col("rejected_by").isNull()
    )


def _build_measure_columns(text: Column) -> dict[str, Column]:
    text = F.coalesce(text, F.lit(""))
    return {"text": text} | {
        name: measure(text).cast("long") for name, measure in MEASURES.items()
    }
