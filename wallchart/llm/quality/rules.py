"""Document quality scoring from weighted rule votes, using only DataFrame functions.

Each rule votes or abstains, and its vote is weighted by its estimated accuracy on the corpus, so failing one rule does
not automatically reject a document. The thresholds are standard for web text (Rae et al., 2021; Penedo et al., 2024).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr, struct, when

from wallchart.llm.quality.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
)
from wallchart.llm.quality.signals import with_signals
from wallchart.runtime.scratch import materialize

# Vote patterns are collected to the driver, and there can be up to 3 ** MAX_RULES of them.
MAX_RULES = 12


class Rule(NamedTuple):
    """A labeling rule defined by SQL predicates on the signals. ``bad`` takes precedence; with no match it abstains."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return the vote for each row: -1 (bad), 0 (abstain) or 1 (good)."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", bad="n_words < 50"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.01 * n_words"),
    Rule("bare_marks", bad="n_bare_marks > 0.2 * n_words"),
    Rule(
        "plain_letters",
        bad="n_punctuation + n_digits > 0.12 * word_chars",
        good="n_punctuation + n_digits + n_capitals < 0.12 * word_chars",
    ),
    Rule("capitals", bad="n_capitals > 0.3 * word_chars"),
    Rule(
        "sentence_length",
        bad="n_words NOT BETWEEN 2 * n_sentence_ends AND 100 * (n_sentence_ends + 1)",
    ),
    Rule(
        "line_endings",
        bad="n_finished_lines < 0.12 * n_lines",
        good="n_finished_lines > 0.9 * n_lines",
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_words", bad="n_repeat_words > 0.3 * n_words"),
)

# Hard filter, applied regardless of the votes: the text is too short or mostly repeated.
BASELINE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def fit_rules(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows, without any labels."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    pattern_counts = (
        signals.groupBy(array(*[rule.vote() for rule in rules])).count().collect()
    )
    return fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )


def score_quality(
    signals: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Add quality columns to the output of ``with_signals``, which is materialized once for fitting and scoring.

    - ``objections``: the names of the rules that voted bad.
    - ``quality``: the posterior probability that the document is good.
    - ``base_failed``: fewer than 50 words, or over half of them repeated. Null and empty texts always fail.
    - ``kept``: not ``base_failed``, and ``quality`` is at least ``threshold``.

    Duplicate rows each count toward the fit and get the same result. Existing columns with a signal or output name are
    overwritten. Empty input returns an empty DataFrame.
    """
    signals = materialize(signals)
    quality = fit_rules(signals, rules).probability([rule.vote() for rule in rules])
    return signals.withColumns(
        {
            "base_failed": expr(BASELINE_FAILURE_CONDITION),
            "kept": ~expr(BASELINE_FAILURE_CONDITION) & (quality >= threshold),
            "quality": quality,
            "objections": array_compact(
                array(*[when(rule.vote() == BAD, rule.name) for rule in rules])
            ),
        }
    )


def filter_by_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with only the input columns."""
    packed = docs.select(struct("*").alias("row"))
    return (
        score_quality(with_signals(packed, f"row.{text}"), rules, threshold)
        .where("kept")
        .select("row.*")
    )
