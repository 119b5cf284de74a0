"""Weakly supervised quality filtering, using only native column expressions.

Each rule votes that a text is good or bad, or abstains. Expectation-maximisation (EM) estimates
each rule's vote distribution on good and bad texts without labels (Dawid and Skene, 1979). Texts
are then filtered on their posterior probability, so no single rule acts as a hard filter and
unreliable rules get little weight.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plantledger.llm.expressions import bind_once, one_based_indices, total
from plantledger.llm.tables import text_or_empty
from plantledger.sources.scratch import materialize

BAD, ABSTAIN, GOOD = VOTES = range(3)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8

# Only vote pattern counts are collected to the driver, and n rules give at most 3 ** n patterns.
MAX_RULES = 12

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by at this from are "
    "der die und den von zu das mit sich des auf für ist nicht ein eine dem "
    "de la le et les en un du une que est pour dans pas par au "
    "el y los del se las por con no una su para"
).split()


@dataclass(frozen=True)
class QualityRule:
    """Labelling function that votes by SQL condition: ``bad`` first, then ``good``, else abstain."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return this rule's vote as an expression over the ``compute_text_metrics`` columns."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


QUALITY_RULES = (
    QualityRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.01 * n_words"
    ),
    QualityRule(
        "stop_words",
        bad="n_stop_words < 0.04 * n_words",
        good="n_stop_words > 0.1 * n_words",
    ),
    QualityRule(
        "letters",
        bad="n_other_chars > 0.1 * word_chars",
        good="n_other_chars < 0.06 * word_chars",
    ),
    QualityRule("capitals", bad="n_capitals > 0.3 * word_chars"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule(
        "repeated_words",
        bad="n_repeat_words > 0.2 * n_words",
        good="n_repeat_words = 0",
    ),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule(
        "sentences",
        bad="n_words NOT BETWEEN 2 * n_sentences AND 100 * (n_sentences + 1)",
        good="n_words BETWEEN 5 * n_sentences AND 40 * n_sentences",
    ),
)

BASE_FAILED_SQL = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Prior vote distributions on bad and good texts, assuming rules are better than chance. The prior's
# weight scales with corpus size, which prevents a clean corpus from being split into two classes.
_PRIOR_VOTES = ((0.6, 0.3, 0.1), (0.1, 0.3, 0.6))
_PRIOR_SHARE, _PRIOR_TEXTS = 0.02, 2
_MAX_ROUNDS, _TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each rule's vote probabilities on bad and good texts."""

    good_share: float
    on_bad: Sequence[Sequence[float]]
    on_good: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
    ) -> LabelModel:
        """Fit the model with EM, given the number of texts per vote pattern."""
        model = cls(0.5, *([vote_probs] * rule_count for vote_probs in _PRIOR_VOTES))
        posteriors = dict.fromkeys(pattern_counts, math.inf)
        for _ in range(_MAX_ROUNDS):
            previous, posteriors = posteriors, {
                votes: model.posterior(votes) for votes in pattern_counts
            }
            if all(
                abs(posteriors[votes] - previous[votes]) < _TOLERANCE
                for votes in pattern_counts
            ):
                break
            model = cls._most_likely(pattern_counts, posteriors, rule_count)
        return model

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a text with these votes is good."""
        log_likelihood_ratio = sum(
            weights[vote] for weights, vote in zip(self._weights(), votes, strict=True)
        )
        return 1 / (1 + math.exp(-self._prior_odds() - log_likelihood_ratio))

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        """Return ``posterior`` as a column expression."""
        terms = (
            lit(weights)[vote]
            for weights, vote in zip(self._weights(), votes, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(self._prior_odds()))))

    def accuracies(self) -> list[float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        accuracies = []
        for on_bad, on_good in zip(self.on_bad, self.on_good, strict=True):
            p_correct = (
                self.good_share * on_good[GOOD] + (1 - self.good_share) * on_bad[BAD]
            )
            p_incorrect = (
                self.good_share * on_good[BAD] + (1 - self.good_share) * on_bad[GOOD]
            )
            accuracies.append(p_correct / (p_correct + p_incorrect))
        return accuracies

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _weights(self) -> list[list[float]]:
        rule_probs = zip(self.on_bad, self.on_good, strict=True)
        return [
            [math.log(good[vote] / bad[vote]) for vote in VOTES]
            for bad, good in rule_probs
        ]

    @classmethod
    def _most_likely(
        cls, pattern_counts: Mapping, posteriors: Mapping, rule_count: int
    ) -> LabelModel:
        prior_weight = _PRIOR_SHARE * sum(pattern_counts.values()) + _PRIOR_TEXTS
        bad_counts, good_counts = (
            [[prior_weight * p for p in vote_probs] for _ in range(rule_count)]
            for vote_probs in _PRIOR_VOTES
        )
        for votes, n_texts in pattern_counts.items():
            for rule_idx, vote in enumerate(votes):
                good_counts[rule_idx][vote] += n_texts * posteriors[votes]
                bad_counts[rule_idx][vote] += n_texts * (1 - posteriors[votes])
        probs = (
            [[n / sum(counts) for n in counts] for counts in class_counts]
            for class_counts in (bad_counts, good_counts)
        )
        return cls(
            sum(good_counts[0]) / (sum(good_counts[0]) + sum(bad_counts[0])), *probs
        )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the quality rules, computed over the full ``text``.

    All counts are 0 for null text. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by an 8-word window that occurs more than once in
    the text. ``n_other_chars`` counts non-letter characters within words.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    parsed = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": array_remove(
                split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""
            ),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": bind_once(_window_hashes(words), _count_repeated_words),
        "n_lines": size(lines),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_other_chars": regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_sentences": regexp_count(text, lit(r"[.!?]")),
    }
    return parsed.select(
        "doc_id", *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def fit_label_model(
    metrics: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> LabelModel:
    """Estimate the rules' reliability from their votes on all texts with at least one word."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    votes = [rule.vote().alias(rule.name) for rule in rules]
    pattern_counts = metrics.filter("n_words > 0").groupBy(*votes).count().collect()
    return LabelModel.fit(
        {row[:-1]: row[-1] for row in sorted(pattern_counts)}, len(rules)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return each row's text metrics, ``base_failed``, posterior ``quality`` and ``kept`` flag.

    A text fails the base check if it has fewer than 20 words (including null text) or if more than
    30% of its words are in repeated windows. Other texts are kept if ``quality >= min_quality``.
    Duplicate rows each contribute to the fit, and null ids pass through.
    """
    metrics = materialize(compute_text_metrics(docs))
    quality = fit_label_model(metrics, rules).posterior_column(
        [rule.vote() for rule in rules]
    )
    scored = metrics.withColumns(
        {"base_failed": expr(BASE_FAILED_SQL), "quality": quality}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def _window_hashes(words: Column) -> Column:
    starts = one_based_indices(size(words) - REPEAT_WINDOW + 1)
    return transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting by hash makes duplicates adjacent. The sort is skipped for texts without duplicates,
    which is the common case.
    """

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.hash.isin(get(windows, i - 1).hash, get(windows, i + 1).hash)

        return sort_array(F.filter(windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        window_size = lit(REPEAT_WINDOW)
        return total(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, window_size)
            )
        )

    indexed_hashes = transform(
        hashes, lambda x, i: struct(x.alias("hash"), i.alias("start"))
    )
    word_count = bind_once(
        bind_once(sort_array(indexed_hashes), find_duplicate_starts),
        count_covered_words,
    )
    return when(size(array_distinct(hashes)) < size(hashes), word_count).otherwise(0)
