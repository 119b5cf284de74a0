"""Detect keys, tokens and passwords in text using only column expressions.

Three regex patterns match secrets with known formats. Any other long token is scored by two
character-level Markov models, one for random strings and one for ordinary identifiers, and is
reported if the log-likelihood ratio classifies it as random.
"""

from __future__ import annotations

import json
import math
import operator
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    base64,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from plantledger.llm.expressions import bind_once, one_based_indices, running
from plantledger.llm.tables import text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A rule for leftmost non-overlapping ``regex`` matches with ``group`` at least ``min_length`` long."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"

# The standard and URL-safe base64 alphabets.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}+={0,2}"

_NUM_ASCII_CODES = 128

# Sample sizing: the typical bytes per word, including its space, and the maximum word stride.
# At least one in that many words is taken from each sampled text.
_WORD_BYTES, _MAX_WORD_STRIDE = 7, 4

# Spark's config documentation is short, so it is oversampled this many times, generating
# different identifiers each time.
_MANUAL_READINGS = 8

# Additive smoothing for every count, so two untrained models give every token the same score.
_SMOOTHING = 0.5

# Caps how much one rare transition, such as a word boundary in a compound identifier, can
# contribute to the randomness score.
_MAX_TRANSITION_LOG_ODDS = 4.0


@dataclass(frozen=True)
class RandomnessModel:
    """Log odds of random versus ordinary text for each transition between ASCII codes."""

    step_odds: Sequence[float]

    def log_odds(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token."""
        odds_table = from_json(lit(json.dumps(self.step_odds)), "array<double>")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, code: acc + odds_table[code],
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on ``token`` and ``is_random``, ignoring rows with a null.

    Only transition counts are collected to the driver, at most two per pair of ASCII codes.
    """
    token = regexp_replace("token", f"[^{ALPHABET}]", " ")
    transitions = samples.dropna(subset=["is_random"]).select(
        "is_random", explode(_encode_transitions(token))
    )
    counts = {
        row[:2]: row[2]
        for row in transitions.groupBy(*transitions.columns).count().collect()
    }
    log_odds = [0.0] * _NUM_ASCII_CODES**2
    for first in ALPHABET:
        codes = [ord(first) * _NUM_ASCII_CODES + ord(second) for second in ALPHABET]
        random_logp, ordinary_logp = (
            _transition_log_probs(counts, label, codes) for label in (True, False)
        )
        for code in codes:
            log_odds[code] = round(
                min(random_logp[code] - ordinary_logp[code], _MAX_TRANSITION_LOG_ODDS),
                4,
            )
    return RandomnessModel(log_odds)


def build_corpus_samples(docs: DataFrame, sample_words: int = 200_000) -> DataFrame:
    """Generate labelled training samples from about ``sample_words`` words of an unlabelled corpus.

    Words are sampled uniformly from the full texts. Spark's config names and descriptions are added
    so that English identifiers score as ordinary in any corpus.
    """
    texts = docs.select(text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    stride = total_bytes // (_WORD_BYTES * sample_words) + 1
    word_stride = min(stride, _MAX_WORD_STRIDE)
    texts = texts.withColumn("seed", xxhash64("text"))
    sampled_texts = texts.filter(
        col("seed") % -(-stride // word_stride) == 0
    ).distinct()

    spark_configs = docs.sparkSession.sql("SET -v").selectExpr(
        "concat_ws(' ', regexp_replace(key, '[.]|(?=[A-Z])', ' '), meaning) AS text",
        f"explode(sequence(1, {_MANUAL_READINGS})) AS reading",
    )
    config_texts = spark_configs.select(
        "text", xxhash64("text", "reading").alias("seed")
    )
    return _build_word_samples(sampled_texts, word_stride).union(
        _build_word_samples(config_texts, 1)
    )


def _build_word_samples(texts: DataFrame, stride: int) -> DataFrame:
    """Build samples from one in ``stride`` words, selected by the ``seed`` of each ``text``.

    Ordinary samples are the words themselves, plus compounds in common identifier and path styles.
    Random samples are hash digests in common encodings.
    """
    word_pattern = lit(r"(?<!\S)(?:[A-Za-z][a-z]{0,24}|[A-Z]{2,25})(?=[.,!?]*(?!\S))")
    words = regexp_extract_all("text", word_pattern, 0)
    style = pmod(F.hash("seed", "place"), 24)
    word = lower("word")
    next_word = lower(get("words", col("place") + 1))
    position = col("place")
    identifiers = array(
        concat(word, initcap(next_word)),
        concat(initcap(word), initcap(next_word)),
        upper(concat_ws("_", word, next_word)),
        *[concat_ws(separator, word, next_word) for separator in "_-/"],
        concat_ws("_", word, pmod("seed", lit(2100))),
        concat(word, position),
    )
    as_hex = md5(concat_ws(" ", "seed", position))
    as_base64 = rtrim(base64(unhex(as_hex)), lit("="))
    as_alnum = translate(as_base64, "+/", "")
    keys = array(
        as_base64,
        translate(as_base64, "+/", "-_"),
        as_alnum,
        upper(as_alnum),
        lower(as_alnum),
        as_hex,
    )
    tokens = array(
        "word", identifiers[style % size(identifiers)], keys[style % size(keys)]
    )
    return (
        texts.select("seed", words.alias("words"))
        .select("*", posexplode("words").alias("place", "word"))
        .filter(xxhash64("seed", "place") % stride == 0)
        .select(posexplode(tokens).alias("kind", "token"))
        .select("token", (col("kind") == 2).alias("is_random"))
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_odds_per_char: float = 1.0,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``) of each full ``text``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, with ties
    broken by pattern order. A token of at least 16 characters that contains a letter is reported as
    ``random`` if its log odds per character exceed ``min_log_odds_per_char`` and no pattern match
    covers it. Null or empty text has no spans. Rows are independent, and null ids pass through.
    """

    def is_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (
            model.log_odds(token) > min_log_odds_per_char * F.length(token)
        )

    def find_pattern_spans(pattern: SecretPattern, order: int) -> Column:
        groups = regexp_extract_all("text", lit(pattern.regex), pattern.group)
        meets_min_length = transform(
            groups, lambda group: F.length(group) >= pattern.min_length
        )
        return _spans(pattern.regex, meets_min_length, pattern.kind, order)

    def drop_covered_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                return (span.kind != RANDOM_KIND) | (
                    span.end > zeroifnull(get(max_ends, i - 1))
                )

            return transform(
                F.filter(spans, should_keep), lambda span: span.dropFields("order")
            )

        return bind_once(running(spans.end, greatest), filter_spans)

    random_mask = transform(
        regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0), is_random
    )
    span_arrays = [
        find_pattern_spans(pattern, order) for order, pattern in enumerate(patterns)
    ]
    span_arrays.append(
        _spans(_CANDIDATE_PATTERN, random_mask, RANDOM_KIND, len(patterns))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.select(
        "doc_id",
        bind_once(sort_array(concat(*span_arrays)), drop_covered_spans).alias("spans"),
    )


def _spans(regex: str, match_mask: Column, kind: str, order: int) -> Column:
    """Return the spans in ``text`` of the ``regex`` matches selected by ``match_mask``.

    A match's end offset is the cumulative length of all matches so far and the gaps before them.
    Offsets are only computed for the few texts that have a selected match.
    """

    def build_spans(lengths: Column) -> Column:
        def build_span(entry: Column, end: Column) -> Column:
            start = (end - entry.length).alias("start")
            return struct(
                start,
                lit(order).alias("order"),
                end.alias("end"),
                lit(kind).alias("kind"),
            )

        return zip_with(lengths, running(lengths.with_gap, operator.add), build_span)

    def measure_match(match: Column, gap: Column) -> Column:
        length = zeroifnull(F.length(match))
        return struct(
            length.alias("length"), (F.length(gap) + length).alias("with_gap")
        )

    def select_spans(mask: Column) -> Column:
        matches = regexp_extract_all("text", lit(regex), 0)
        spans = bind_once(
            zip_with(matches, split("text", regex), measure_match), build_spans
        )
        selected = F.filter(spans, lambda _, i: get(mask, i))
        return when(array_contains(mask, True), selected).otherwise(array())

    return bind_once(match_mask, select_spans)


def _encode_transitions(token: Column) -> Column:
    """Encode each pair of consecutive characters as one integer."""

    def encode_pairs(codes: Column) -> Column:
        return transform(
            one_based_indices(size(codes) - 1),
            lambda i: codes[i - 1] * _NUM_ASCII_CODES + codes[i],
        )

    return bind_once(
        transform(split(token, ""), lambda character: F.ascii(character)), encode_pairs
    )


def _transition_log_probs(
    counts: Mapping, label: bool, transitions: Sequence[int]
) -> dict[int, float]:
    smoothed = {code: counts.get((label, code), 0) + _SMOOTHING for code in transitions}
    total = sum(smoothed.values())
    return {code: math.log(count / total) for code, count in smoothed.items()}
