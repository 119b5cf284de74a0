"""Audit overlap between document filters: rows removed in every ordering, and Shapley attribution.

In any ordering, the filters applied so far form a *coalition*, which removes the rows that fail any
of its members. All metrics can therefore be derived from one table of removal counts per coalition.
A step's removals are the difference between two coalitions, and the Shapley values are the additive
model that best fits the table under the Shapley kernel (Charnes, Golany, Keane and Rousseau, 1988;
Lundberg and Lee, 2017).

Rows are pre-aggregated by ``part`` and failure pattern before any shuffle, so a hot ``part`` does
not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    collect_list,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    split,
    struct,
    unhex,
    when,
)

from plantledger.llm.expressions import bind_once
from plantledger.llm.tables import join_lookup, text_or_empty
from plantledger.sources.scratch import materialize

# The audit has one row per step of every ordering: 4,320 rows per part at this limit.
MAX_FILTERS = 6

TEXT_FILTERS = "ABCDE"

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# DuckDB SQL that audits the text filters against the labels by enumerating every ordering.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text), 'C', ''),
        if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY text), 'E', '')) AS failed
    FROM texts
), patterns AS (
    SELECT part, failed, count(*) AS docs,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
           count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
    FROM failures GROUP BY ALL
), orders AS (
    WITH RECURSIVE grown(filter_order) AS (
        SELECT '' UNION ALL
        SELECT filter_order || letter FROM grown, unnest(['A', 'B', 'C', 'D', 'E']) AS l(letter)
        WHERE NOT contains(filter_order, letter))
    SELECT filter_order FROM grown WHERE length(filter_order) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, filter_order[step]) AS fails,
           regexp_matches(failed, '[_' || left(filter_order, step - 1) || ']') AS gone
    FROM patterns, orders, range(1, 6) AS s(step)
), steps AS (
    SELECT part, filter_order, step::INT AS step, letter,
           sum(if(fails OR gone, 0, docs))::BIGINT AS kept,
           sum(if(fails AND NOT gone, docs, 0))::BIGINT AS removed,
           sum(if(fails AND gone, docs, 0))::BIGINT AS redundant,
           sum(if(failed = letter, docs, 0))::BIGINT AS unique_fails,
           sum(if(fails AND NOT gone, good, 0))::BIGINT AS good_lost,
           sum(if(fails AND NOT gone, toxic, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM steps
"""


def evaluate_text_filters(docs: DataFrame, part_col: str = "source") -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and failure flags for five common full-text filters.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: more than 2% of the
    characters are A to Z. D: contains one of ``#$%&*|``. E: a row with a smaller ``doc_id`` has the
    same text.

    Null text is treated as empty and fails A. Rows with equal ``doc_id`` do not cause each other to
    fail E, and a row with a null ``doc_id`` neither fails E nor causes another row to fail it. Text
    digests are shuffled instead of the text itself.
    """
    text = text_or_empty()
    words = array_remove(split(text, _WHITESPACE_PATTERN), "")
    word_counts = bind_once(
        words, lambda tokens: array(F.size(tokens), F.size(array_distinct(tokens)))
    )
    metrics_df = materialize(
        docs.select(
            "doc_id",
            F.col(part_col).alias("part"),
            word_counts.alias("words"),
            length(regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("capitals"),
            length(text).cast("long").alias("characters"),
            text.rlike("[#$%&*|]").alias("has_symbol"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    digest_counts_df = metrics_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    word_count, distinct_word_count = (F.col("words")[i].cast("long") for i in (0, 1))
    return join_lookup(
        metrics_df, materialize(digest_counts_df.filter("n > 1").drop("n")), ["digest"]
    ).select(
        "doc_id",
        "part",
        (word_count < 200).alias("A"),
        (100 * distinct_word_count < 50 * word_count).alias("B"),
        (100 * F.col("capitals") > 2 * F.col("characters")).alias("C"),
        F.col("has_symbol").alias("D"),
        (F.col("doc_id") > F.col("first")).eqNullSafe(True).alias("E"),
    )


def audit_filters(
    failures_df: DataFrame,
    filters: Sequence[str],
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``failures_df`` has a ``part`` column and one boolean column named after each filter.
    ``filter_order`` is the concatenation of these names. Rows are counted within each part:

    - ``kept``: rows remaining after this step, and ``removed``: rows dropped by it;
    - ``redundant``: rows that fail this step's filter but were removed earlier;
    - ``unique_fails``: rows that fail only this filter;
    - one column per entry in ``losses``: rows removed by this step that meet the condition;
    - ``shapley``: this filter's ``removed`` summed over all orderings, which equals its Shapley
      value times the number of orderings.

    A null part is treated as the empty string and a null failure flag as a pass. Duplicate rows are
    counted separately. Empty input produces empty output.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(filters)}"
        )
    losses = losses or {}
    removals = F.col("removals")
    full_mask = 2 ** len(filters) - 1
    shapley_values = [
        sum(
            removals[coalition] * weight
            for coalition, weight in enumerate(weights)
            if weight
        )
        for weights in _integer_shapley_weights(len(filters))
    ]
    prior_mask = F.col("before")
    filter_mask = F.col("alone")

    def marginal_count(coalition_counts: Column) -> Column:
        return coalition_counts[prior_mask + filter_mask] - coalition_counts[prior_mask]

    return (
        compute_coalition_removals(failures_df, filters, losses)
        .withColumn("shares", array(*shapley_values))
        .selectExpr(
            "*", f"inline(array({', '.join(_generate_step_sql(len(filters)))}))"
        )
        .select(
            "part",
            lit([*map("".join, permutations(filters))])[F.col("order")].alias(
                "filter_order"
            ),
            "step",
            (F.col("rows") - removals[prior_mask + filter_mask]).alias("kept"),
            marginal_count(removals).alias("removed"),
            (removals[filter_mask] - marginal_count(removals)).alias("redundant"),
            (removals[full_mask] - removals[full_mask - filter_mask]).alias(
                "unique_fails"
            ),
            *[
                marginal_count(F.col("losses")[i]).alias(name)
                for i, name in enumerate(losses)
            ],
            F.col("shares")[F.col("player")].alias("shapley"),
        )
    )


def compute_coalition_removals(
    failures_df: DataFrame, filters: Sequence[str], losses: Mapping[str, Column]
) -> DataFrame:
    """Return each ``part``'s total ``rows``, and its ``removals`` and ``losses`` per coalition.

    The count arrays are indexed by coalition bitmask, where bit i is set if filter i is a member.
    """
    failure_mask = sum(
        when(F.col(name), 1 << bit).otherwise(0) for bit, name in enumerate(filters)
    )
    counts = array(count("*"), *[count_if(condition) for condition in losses.values()])
    by_pattern = failures_df.groupBy(
        text_or_empty("part").alias("part"), failure_mask.alias("pattern")
    )
    by_part = by_pattern.agg(counts.alias("tallies")).groupBy("part")

    def sum_by_coalition(count_index: int) -> Column:
        count_sql = (
            f"if(found.pattern & coalition > 0, found.tallies[{count_index}], 0)"
        )
        sum_sql = f"aggregate(patterns, 0L, (sofar, found) -> sofar + {count_sql})"
        return expr(
            f"transform(sequence(0, {2 ** len(filters) - 1}), coalition -> {sum_sql})"
        )

    # The collected list is bounded: each part has at most one entry per failure pattern.
    return by_part.agg(
        F.sum(F.col("tallies")[0]).alias("rows"),
        collect_list(struct("pattern", "tallies")).alias("patterns"),
    ).select(
        "part",
        "rows",
        sum_by_coalition(0).alias("removals"),
        array(*[sum_by_coalition(i + 1) for i in range(len(losses))]).alias("losses"),
    )


def shapley_weights(num_players: int) -> list[list[Fraction]]:
    """Return, for each player, the weight of each coalition's payoff in its Shapley value.

    The values minimise the kernel-weighted squared error of their sums over the proper coalitions,
    subject to summing to the grand coalition's payoff. The normal equations, augmented with that
    constraint, are linear in the payoffs. They are therefore solved once, in rational arithmetic,
    with one right-hand side per coalition. The solution applies to any game in which the empty
    coalition has payoff 0.
    """
    full_mask = 2**num_players - 1
    num_unknowns = num_players + 1
    matrix = [
        [Fraction(0)] * (num_unknowns + full_mask + 1) for _ in range(num_unknowns)
    ]
    for coalition in range(1, full_mask):
        members = [player for player in range(num_players) if coalition >> player & 1]
        size = len(members)
        kernel = Fraction(
            num_players - 1, comb(num_players, size) * size * (num_players - size)
        )
        for member in members:
            for col in [*members, num_unknowns + coalition]:
                matrix[member][col] += kernel
    for player in range(num_players):
        matrix[player][num_players] = matrix[num_players][player] = Fraction(1)
    matrix[num_players][num_unknowns + full_mask] = Fraction(1)
    return [row[num_unknowns:] for row in _gauss_jordan_eliminate(matrix)[:num_players]]


def _gauss_jordan_eliminate(matrix: list[list[Fraction]]) -> list[list[Fraction]]:
    """Apply Gauss-Jordan elimination. Any nonzero pivot works because the arithmetic is exact."""
    for pivot in range(len(matrix)):
        matrix = matrix[:pivot] + sorted(
            matrix[pivot:], key=lambda row: row[pivot] == 0
        )
        pivot_row = [entry / matrix[pivot][pivot] for entry in matrix[pivot]]
        matrix = [
            [a - row[pivot] * b for a, b in zip(row, pivot_row, strict=True)]
            for row in matrix
        ]
        matrix[pivot] = pivot_row
    return matrix


def _integer_shapley_weights(num_players: int) -> list[list[int]]:
    """Scale the Shapley weights by the number of orderings, which makes them integers."""
    return [
        [int(w * factorial(num_players)) for w in row]
        for row in shapley_weights(num_players)
    ]


def _generate_step_sql(num_players: int) -> Iterator[str]:
    """Yield a SQL struct for each step of each ordering.

    ``before`` is the bitmask of the preceding filters, and ``alone`` that of the step's own filter.
    """
    for order_index, order in enumerate(permutations(range(num_players))):
        for position, player in enumerate(order):
            prior_mask = sum(1 << prior_player for prior_player in order[:position])
            yield (
                f"struct({order_index} AS order, {position + 1} AS step, {player} AS player,"
                f" {prior_mask} AS before, {1 << player} AS alone)"
            )
