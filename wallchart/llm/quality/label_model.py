"""Label model that estimates rule accuracies from unlabeled votes (Dawid and Skene, 1979; Ratner et al., 2016).

Each document is good with some prior probability. Rules are conditionally independent given the true label, and each
has its own accuracy when it does not abstain. Document counts per vote pattern are sufficient statistics, so
expectation-maximisation (EM) over the aggregated counts is exact for any corpus size.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors, and their strength as a pseudo-count of documents.
_ASSUMED_ACCURACY = 0.8
_ASSUMED_GOOD_SHARE = 0.7
_ASSUMED_DOCUMENTS = 10
# Clamp accuracies so that no rule gets a negative or infinite weight.
_LEAST_ACCURACY, _MOST_ACCURACY = 0.5, 0.99
_TOLERANCE, _MAX_STEPS = 1e-9, 500


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


class LabelModel(NamedTuple):
    """The estimated fraction of good documents, and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds[Vote: (int, Column)](self, votes: Sequence[Vote]) -> float | Column:
        """Return the log odds that a document with these votes is good."""
        return sum(
            (vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)),
            _logit(self.good_share),
        )

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a row is good."""
        return 1 / (1 + exp(-lit(self.log_odds(votes))))


def _run_em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    n_good = _ASSUMED_GOOD_SHARE * _ASSUMED_DOCUMENTS
    n_docs = _ASSUMED_DOCUMENTS
    n_correct = [_ASSUMED_ACCURACY * _ASSUMED_DOCUMENTS] * len(model.accuracies)
    n_votes = [_ASSUMED_DOCUMENTS] * len(model.accuracies)
    for votes, count in pattern_counts.items():
        expected_good = count / (1 + math.exp(-model.log_odds(votes)))
        n_good += expected_good
        n_docs += count
        for rule_idx, vote in enumerate(votes):
            if vote != ABSTAIN:
                n_correct[rule_idx] += (
                    expected_good if vote == GOOD else count - expected_good
                )
                n_votes[rule_idx] += count
    accuracies = (
        min(max(correct / total, _LEAST_ACCURACY), _MOST_ACCURACY)
        for correct, total in zip(n_correct, n_votes)
    )
    return LabelModel(n_good / n_docs, tuple(accuracies))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit a label model with EM, given the document count for each vote pattern."""
    model = LabelModel(_ASSUMED_GOOD_SHARE, (_ASSUMED_ACCURACY,) * n_rules)
    pattern_counts = dict(sorted(pattern_counts.items()))
    for _ in range(_MAX_STEPS):
        model, previous = _run_em_step(model, pattern_counts), model
        if (
            math.dist(
                (model.good_share, *model.accuracies),
                (previous.good_share, *previous.accuracies),
            )
            < _TOLERANCE
        ):
            break
    return model
