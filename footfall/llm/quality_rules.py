"""Heuristic quality rules combined by weighted voting instead of applied as hard filters.

When all rules must pass, any false positive drops a good document. Here each rule votes yes, votes
no or abstains, a label model learns each rule's accuracy from the whole corpus, and documents are
filtered on the posterior. Metrics, votes and scores are all DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    concat_ws,
    expr,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    when,
)

from footfall.llm.corpus import WORD_PATTERN, select_texts
from footfall.llm.label_model import ABSTAIN, NO, YES, LabelModel
from footfall.plans.bounded import collect_bounded
from footfall.plans.lineage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_VOTE_PATTERNS = 200_000

# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    the be to of and that have with in is
    der die das und den von zu mit ist nicht
    le la les de des et un une du est
    el los las del que y en por con para
"""


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on :func:`compute_text_metrics` columns. Abstains if neither is true."""

    name: str
    against: str
    in_favour: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote for each row."""
        return (
            when(expr(self.against), NO)
            .when(expr(self.in_favour), YES)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("runs_of_marks", "n_mark_runs > 0.1 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * word_chars AND n_words > 5"),
    Rule(
        "letterless_words",
        "n_letterless_words > 0.2 * n_words AND n_letterless_words > 3",
    ),
    Rule(
        "word_length",
        "n_words > 5 AND word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_words", "n_repeat_words > 0.3 * n_words"),
    Rule("plain_words", "n_odd_words > 0.3 * n_words", "n_odd_words < 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters > 0.2 * word_chars",
        "n_non_letters < 0.1 * word_chars",
    ),
    Rule("line_ends", "n_ended_lines < 0.2 * n_lines", "n_ended_lines > 0.6 * n_lines"),
    Rule("stop_words", "n_stop_words < 2 AND n_words >= 50", "n_stop_words >= 3"),
)

# Patterns counted in the "outline" column: the text with each lowercase run collapsed to "a".
_OUTLINE_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\pL\pM\s]",
    "n_mark_runs": r"[!?#*$%&=_~]{2,}",
    "n_letterless_words": r"(?<!\S)[^\pL\s]++(?!\S)",
    "n_odd_words": r"""(?:[^\pL\pM\s.,;:!?()'"’“”-]|[!?]{2})\S*""",
    "n_ended_lines": r"""[.!?"”][\x20\t\r]*+(?:\n|\z)""",
}


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the metrics used by the rules from each row's full text, without a shuffle."""
    tokenized = select_texts(docs).select(
        "doc_id",
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace("text", r"\p{Ll}[\p{Ll}\x20]*\p{Ll}", "a").alias("outline"),
    )
    # Sorting makes duplicate trigrams adjacent, which avoids a quadratic search.
    trigrams_sql = """IF(size(words) < 3, array(), sort_array(transform(sequence(0, size(words) - 3),
        i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS triple, i AS at))))"""
    duplicates_sql = """filter(triples, (t, i) ->
        t.triple = get(triples, i - 1).triple OR t.triple = get(triples, i + 1).triple)"""
    duplicate_positions_sql = (
        f"flatten(transform({duplicates_sql}, t -> array(t.at, t.at + 1, t.at + 2)))"
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(expr(duplicate_positions_sql))),
        "n_stop_words": size(array_intersect("words", lit(STOP_WORDS.split()))),
    } | {
        name: regexp_count("outline", lit(pattern))
        for name, pattern in _OUTLINE_COUNTS.items()
    }
    return tokenized.withColumn("triples", expr(trigrams_sql)).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def fit_rules(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit a label model to the rules' votes on all rows; see its ``accuracies``."""
    vote_patterns = metrics_df.groupBy(*(rule.vote() for rule in rules)).count()
    pattern_counts = np.array(
        sorted(collect_bounded(vote_patterns, MAX_VOTE_PATTERNS)), np.int64
    )
    pattern_counts = pattern_counts.reshape(-1, len(rules) + 1)
    return LabelModel.fit(pattern_counts[:, :-1], pattern_counts[:, -1])


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's metrics with ``base_failed``, ``probability``, ``objections`` and ``kept``.

    Metrics come from :func:`compute_text_metrics`. ``base_failed`` flags documents that fail a hard
    filter: fewer than 50 words, or more than half of the words in repeated trigrams. Any other
    document is kept if its posterior probability of being good is at least ``min_probability``.
    ``objections`` lists the rules that voted against it.

    Returns one row per input row, including null and duplicate ids. Null or empty text has no
    words and fails. Text is never truncated, and other columns are ignored.
    """
    metrics_df = materialize(compute_text_metrics(docs), "measured")
    votes = [rule.vote() for rule in rules]
    failed_rules = [when(vote == NO, rule.name) for rule, vote in zip(rules, votes)]
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    result_columns = {
        "base_failed": expr(base_failed_sql),
        "probability": fit_rules(metrics_df, rules).posterior_column(votes),
        "objections": array_compact(array(*failed_rules)),
    }
    should_keep = ~col("base_failed") & (col("probability") >= min_probability)
    return metrics_df.withColumns(result_columns).withColumn("kept", should_keep)
