"""Text quality rules, with failures recorded as a bitmask.

Scanning the text is the expensive step, so it happens once: the results hold each document's metrics and one bit
per failed rule. A policy is a mask over those bits, so applying another policy or measuring a rule's impact only
needs bitwise operations on the results and never rereads the text. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgermill.functions.columns import with_pushdown_barrier
from ledgermill.llm.expressions import WORD_PATTERN, let, text_or_empty, split_words

REPEAT_WINDOW = 8

# Failure condition for each rule. Order determines bit position, so only append new rules to keep stored results valid.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letterless_words > 40 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "few_sentences": "100 * n_sentence_lines < 12 * n_lines",
    "too_many_words": "n_words > 100000",
}
RULE_BITS = {rule: 1 << i for i, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A set of ``rules`` that a document must pass, identified by ``version``."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(
                f"unknown rules {sorted(unknown)}; choose from {', '.join(RULES)}"
            )

    @property
    def mask(self) -> int:
        """Bitmask of the rules in this policy."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def violations(self) -> Column:
        """Return the ``failures`` bitmask restricted to this policy's rules."""
        return col("failures").bitwiseAND(self.mask)

    def accepts(self) -> Column:
        """Check whether a row of `evaluate_rules` output passes this policy."""
        return self.violations() == 0


MINIMAL = QualityPolicy("minimal-1", ("too_few_words", "repeated_windows"))
STANDARD = QualityPolicy(
    "standard-1",
    (
        *MINIMAL.rules,
        "many_symbols",
        "odd_word_length",
        "repeated_lines",
        "few_letters",
        "shouting",
    ),
)
STRICT = QualityPolicy(
    "strict-1",
    (*STANDARD.rules, "bullet_list", "trailing_off", "few_sentences", "too_many_words"),
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the `text_metrics` and a ``failures`` bitmask of failed rules for each input row.

    Texts are never truncated. Null or empty text has all-zero metrics and fails ``too_few_words``. A value exactly
    at a rule's threshold passes. Null IDs and duplicate rows are processed like any other row. Other columns are
    ignored. Empty input returns no rows. No shuffle is required.
    """
    return _evaluate_rows(
        docs.select("doc_id", text_or_empty().alias("text")), "doc_id"
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD
) -> DataFrame:
    """Add the ``policy`` version and a ``kept`` flag to the output of `evaluate_rules`."""
    return rule_results.withColumns(
        {"policy": lit(policy.version), "kept": policy.accepts()}
    )


def filter_by_policy(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, unchanged and including duplicates. See `evaluate_rules`."""
    df = docs.select(struct("*").alias("doc"), text_or_empty().alias("text"))
    return _evaluate_rows(df, "doc").filter(policy.accepts()).select("doc.*")


def rule_ablations(
    rule_results: DataFrame,
    policies: Sequence[QualityPolicy] = (MINIMAL, STANDARD, STRICT),
) -> DataFrame:
    """Report the impact of each ``rule`` on each ``policy``, using only the output of `evaluate_rules`.

    ``n_failing`` counts documents that fail the rule, and ``n_kept`` counts those the policy keeps.
    ``n_kept_without`` and ``n_kept_with`` are the kept counts with the rule removed and added, and ``words_at_stake``
    is the difference in word count between the two. ``always_with`` is the bitmask shared by all documents that fail
    the rule, which helps identify redundant rules. Empty input returns no rows.
    """
    failure_counts = rule_results.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    cases = [
        struct(lit(policy.version), lit(policy.mask), lit(rule), lit(bit))
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    per_case = failure_counts.select(
        "*", inline(array(*cases)).alias("policy", "mask", "rule", "bit")
    )
    return per_case.groupBy("policy", "rule").agg(
        expr("sum(if(failures & bit <> 0, docs, 0))").alias("n_failing"),
        expr("sum(if(failures & mask = 0, docs, 0))").alias("n_kept"),
        expr("sum(if(failures & mask & ~bit = 0, docs, 0))").alias("n_kept_without"),
        expr("sum(if(failures & (mask | bit) = 0, docs, 0))").alias("n_kept_with"),
        expr("sum(if(failures & (mask | bit) = bit, words, 0))").alias(
            "words_at_stake"
        ),
        expr("bit_and(if(failures & bit <> 0, failures, NULL))").alias("always_with"),
    )


def _evaluate_rows(df: DataFrame, passthrough_col: str) -> DataFrame:
    metrics_df = df.select(
        passthrough_col,
        with_pushdown_barrier(text_metrics(col("text"))).alias("measured"),
    )
    failures = sum(
        expr(condition).cast("long") * RULE_BITS[rule]
        for rule, condition in RULES.items()
    )
    return metrics_df.select(passthrough_col, "measured.*").withColumn(
        "failures", failures
    )


def text_metrics(text: Column) -> Column:
    """Return a struct of all metrics referenced by `RULES`. Lines with no words are not counted."""

    def build_metrics(words: Column, lines: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return regexp_count(text, lit(pattern))

        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_letterless_words": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(?s)^(?>.*\S)(?<=\.\.\.|…)"),
            "n_sentence_lines": count_matching_lines(
                r"""(?s)^(?>.*\S)(?<=[.!?"”。！？])"""
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows. Window strings are only built and sorted if a hash repeats."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    def build_window(start: Column) -> Column:
        window = concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return struct(window.alias("window"), start.alias("start"))

    num_windows = size(words) - (REPEAT_WINDOW - 1)
    sorted_windows = sort_array(transform(sequence(lit(1), num_windows), build_window))
    return (
        when(num_windows < 2, 0)
        .when(size(array_distinct(_window_hashes(words))) == num_windows, 0)
        .otherwise(let(let(sorted_windows, find_repeated_starts), count_covered_words))
    )


def _window_hashes(ngrams: Column, width: int = 1) -> Column:
    """Hash every window by repeatedly doubling ``width``, the number of words each element of ``ngrams`` covers."""
    step = min(width, REPEAT_WINDOW - width)

    def extend_ngrams(current: Column) -> Column:
        heads = F.slice(current, 1, size(current) - step)
        tails = F.slice(current, step + 1, size(current))
        return _window_hashes(
            zip_with(heads, tails, lambda head, tail: xxhash64(head, tail)),
            width + step,
        )

    return let(ngrams, extend_ngrams) if step else ngrams
