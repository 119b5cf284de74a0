"""Language identification by word frequencies, with a backoff to character n-grams.

An in-vocabulary word is scored by its log frequency in each language. Any other word is scored by
the mean over its longest in-vocabulary n-grams. A text is assigned the language with the highest
mean over all its words (Jauhiainen, Linden and Jauhiainen, "HeLI", 2016).

The model stores every word and n-gram whose frequency exceeds the default for unseen features. The
most frequent ones are broadcast. Any that exceed the broadcast limit are joined to the texts that
need them, which gives the same result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    floor,
    left,
    length,
    lit,
    log10,
    regexp_extract_all,
    sequence,
    struct,
)
from pyspark.sql.types import StructType

from plantledger.llm.arrays import (
    chunks,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from plantledger.llm.tables import (
    broadcast_model,
    to_utf8_bytes,
    select_keyed_bytes,
    map_batches,
    join_document_results,
)
from plantledger.llm.words import Words, to_code_points, split_by_char_class
from plantledger.operators.joins import lookup
from plantledger.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# The log10 frequency assumed for a feature that was seen only in other languages.
UNSEEN_LOG_FREQUENCY = -7.0

# A feature's level is 0 for a word, and n for an n-gram.
_WORD_LEVEL = 0
_COUNTS_PER_TASK = 300_000
_HISTOGRAM_BINS_PER_GAIN = 64

_ENTRIES_SCHEMA = "key long, language int, gain float"
_PREDICTIONS_SCHEMA = "lang_pred string, score double, familiarity double, n_words long"


@dataclass(frozen=True)
class FeatureTable:
    """Sorted word and n-gram keys, with per-language gains over the unseen log frequency."""

    keys: np.ndarray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array, languages: pa.Array, gains: pa.Array) -> FeatureTable:
        """Build a table from the entries, deduplicated by key and language."""
        keys, languages, gains = (
            column.to_numpy() for column in (keys, languages, gains)
        )
        order = np.lexsort([languages, keys])
        order = order[
            np.union1d(run_offsets(keys[order]), run_offsets(languages[order]))[:-1]
        ]
        offsets = run_offsets(keys[order]).astype(np.int32)
        return cls(keys[order[offsets[:-1]]], offsets, languages[order], gains[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching keys in ``keys`` and in the table."""
        order = np.argsort(keys)
        positions = np.searchsorted(self.keys, keys[order])
        order = order[positions < len(self.keys)]
        positions = positions[positions < len(self.keys)]
        is_match = self.keys[positions] == keys[order]
        return order[is_match], positions[is_match]


@dataclass(frozen=True)
class LanguageScorer:
    """The languages, sorted by name, and their ``frequent`` features, broadcast to every task."""

    languages: list[str]
    longest_gram: int
    frequent: FeatureTable

    def verdicts(
        self, texts: pa.Array, rare: FeatureTable | None
    ) -> dict[str, np.ndarray]:
        """Return the predicted language, score, familiarity and word count of each text."""
        words = split_by_char_class(texts, str.isalpha)
        word_counts = np.diff(words.offsets)
        zeros = np.zeros(len(texts))
        predictions = np.full(len(texts), UNDETERMINED)
        prob_sums = zeros
        familiarity_sums = zeros
        if self.languages:
            word_ids, unique_hashes = pd.factorize(words.hashes)
            unique_indices = np.empty(len(unique_hashes), np.int64)
            unique_indices[word_ids] = np.arange(len(word_ids))
            tables = [self.frequent, rare] if rare else [self.frequent]
            gains, familiarity = self._gains(words, unique_indices, tables)
            odds = 10.0**gains
            probs = odds / odds.sum(axis=1, keepdims=True) * (familiarity > 0)[:, None]

            best_lang = list_sums(gains.take(word_ids, axis=0), words.offsets).argmax(
                axis=1
            )
            predictions = np.where(
                word_counts > 0, np.array(self.languages)[best_lang], UNDETERMINED
            )
            prob_sums = list_sums(
                probs[word_ids, np.repeat(best_lang, word_counts)], words.offsets
            )
            familiarity_sums = list_sums(familiarity[word_ids], words.offsets)
        score = prob_sums / np.maximum(word_counts, 1)
        familiarity = familiarity_sums / np.maximum(word_counts, 1)
        return {
            "lang_pred": predictions,
            "score": score,
            "familiarity": familiarity,
            "n_words": word_counts,
        }

    def rare_keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, key) pairs for non-broadcast keys that a text may need."""
        words = split_by_char_class(texts, str.isalpha)
        missing_pairs = []
        word_indices = np.arange(len(words.hashes))
        word_indices = np.delete(
            word_indices,
            self.frequent.find(_extract_features(words, word_indices, _WORD_LEVEL)[0])[
                0
            ],
        )
        for level in range(self.longest_gram + 1):
            keys, parents = _extract_features(words, word_indices, level)
            pairs = [words.texts_of(word_indices[parents]), keys]
            missing_pairs.append(np.delete(pairs, self.frequent.find(keys)[0], axis=1))
        rows, keys = np.unique(np.hstack(missing_pairs), axis=1).copy()
        return rows, keys

    def _gains(
        self, words: Words, word_indices: np.ndarray, tables: Sequence[FeatureTable]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean gains and familiarity at the first backoff level with a match."""
        n_languages = len(self.languages)
        levels = [_WORD_LEVEL, *range(self.longest_gram, 0, -1)]
        gains = np.zeros((len(word_indices), n_languages))
        familiarity = np.zeros(len(word_indices))
        for rank, level in enumerate(levels):
            unmatched = np.flatnonzero(familiarity == 0)
            keys, parents = _extract_features(words, word_indices[unmatched], level)
            gain_sums = np.zeros(len(unmatched) * n_languages)
            match_counts = np.zeros(len(unmatched))
            for table in tables:
                key_indices, table_indices = table.find(keys)
                entry_counts = (
                    table.offsets[table_indices + 1] - table.offsets[table_indices]
                )
                entries = concat_ranges(table.offsets[table_indices], entry_counts)
                flat_indices = (
                    np.repeat(parents[key_indices], entry_counts) * n_languages
                    + table.languages[entries]
                )
                gain_sums += np.bincount(
                    flat_indices, table.gains[entries], len(gain_sums)
                )
                match_counts += np.bincount(
                    parents[key_indices], minlength=len(unmatched)
                )
            gains[unmatched] = (
                gain_sums.reshape(-1, n_languages)
                / np.maximum(match_counts, 1)[:, None]
            )
            familiarity[unmatched[match_counts > 0]] = 1 - rank / len(levels)
        return gains, familiarity


@dataclass(frozen=True)
class LanguageModel:
    """A size-bounded ``scorer`` and a materialized table of the ``rare`` entries it excludes."""

    scorer: LanguageScorer
    rare: DataFrame | None


def fit_language_model(
    labelled_docs: DataFrame, longest_gram: int = 4, broadcast_entries: int = 2_000_000
) -> LanguageModel:
    """Fit a model on word and n-gram counts from the full ``text`` of each row with a ``lang``.

    Words are lowercased runs of letters, of any length. The scorer holds at most
    ``broadcast_entries`` entries of 20 bytes each; this limit does not affect results. Duplicate
    rows are each counted. If there are no labelled words, the model has no languages.
    """
    texts = labelled_docs.select(
        col("lang").cast("string"), to_utf8_bytes().alias("text")
    )
    partial_counts = map_batches(
        texts.dropna(), _count_words, "lang string, feature string, count long"
    )
    with scratch_scope() as materialize_result:
        word_counts = materialize(
            _sum_feature_counts(partial_counts.withColumn("level", lit(_WORD_LEVEL)))
        )
        features = word_counts.unionByName(
            materialize(_count_ngrams(word_counts, longest_gram))
        )
        totals = materialize(
            features.groupBy("lang", "level").agg(F.sum("count").alias("total"))
        )
        languages = sorted(
            lang for (lang,) in totals.select("lang").distinct().collect()
        )
        gain = log10(col("count") / col("total")) - UNSEEN_LOG_FREQUENCY
        feature_gains = lookup(features, totals, ["lang", "level"]).withColumn(
            "gain", gain.cast("float")
        )
        entries = map_batches(
            feature_gains.where("gain > 0"),
            partial(_to_feature_entries, languages),
            _ENTRIES_SCHEMA,
        )
        frequent, rare = _split_by_frequency(materialize(entries), broadcast_entries)
        scorer = LanguageScorer(
            languages, longest_gram, FeatureTable.of(*frequent.toArrow().columns)
        )
        return LanguageModel(scorer, rare and materialize_result(rare))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full ``text``.

    The score is the mean per-word probability of the predicted language, where a word made of
    unknown letters counts as 0. A text that is null or has no letters gets ``und`` with score 0, as
    does every text if the model has no languages. Ties are broken by language name, ascending.
    Null ids and duplicate rows pass through. Scoring a text takes about 50 times its size in
    memory.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    return _predict_languages(texts, model, ["doc_id"]).select(
        "row.doc_id", "lang_pred", "score"
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_familiarity: float = 0.4
) -> DataFrame:
    """Keep rows, unchanged, that have a letter and a mean familiarity of ``min_familiarity`` or more.

    A word's familiarity is 1 if it is in any language's vocabulary and drops with each backoff
    level: with 4-grams, it is 0.8 if a 4-gram matches and 0.2 if only a letter does. It does not
    depend on how many languages share the word. A model with no languages keeps every row that has
    a letter.
    """
    threshold = min_familiarity if model.scorer.languages else 0.0
    predictions = _predict_languages(docs, model, docs.columns)
    return predictions.where(
        (col("n_words") > 0) & (col("familiarity") >= threshold)
    ).select("row.*")


def _predict_languages(
    docs: DataFrame, model: LanguageModel, kept: Sequence[str]
) -> DataFrame:
    """Return each row's predictions, with its ``kept`` columns nested in a ``row`` struct."""
    scorer = broadcast_model(docs.sparkSession, model.scorer)
    docs = docs.withColumn("text", col("text").cast("string"))
    rows = docs.select(struct("*").alias("row"))
    if model.rare:
        schema = "document struct<high long, low long>, key long"
        rare_keys = map_batches(
            select_keyed_bytes(docs), partial(_list_rare_keys, scorer), schema
        )
        entries = collect_set(struct(*model.rare.columns)).alias("rare")
        rare_by_doc = (
            lookup(rare_keys, model.rare, ["key"], "inner")
            .groupBy("document")
            .agg(entries)
        )
        rows = join_document_results(docs, materialize(rare_by_doc))
    row_schema = docs.select(
        struct(*[docs[f"`{name}`"] for name in kept]).alias("row")
    ).schema
    schema = StructType(
        [*row_schema.toNullable(), *StructType.fromDDL(_PREDICTIONS_SCHEMA)]
    )
    return map_batches(rows, partial(_predict_batches, scorer, kept), schema)


def _predict_batches(
    scorer: Broadcast, kept: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    text_batches = (
        batch.append_column("text", batch["row"].field("text")) for batch in batches
    )
    for chunk in chunks(text_batches):
        has_rare = "rare" in chunk.column_names
        rare = FeatureTable.of(*chunk["rare"].flatten().flatten()) if has_rare else None
        row = pa.StructArray.from_arrays(
            [chunk["row"].field(name) for name in kept], kept
        )
        yield pa.record_batch(
            {"row": row, **scorer.value.verdicts(chunk["text"], rare)}
        )


def _list_rare_keys(
    scorer: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        rows, keys = scorer.value.rare_keys(chunk["text"])
        yield pa.record_batch({"document": chunk["document"].take(rows), "key": keys})


def _extract_features(
    words: Words, word_indices: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature keys at ``level`` and the position of each key's word in ``word_indices``."""
    if level == _WORD_LEVEL:
        return words.hashes[word_indices].view(np.int64), np.arange(len(word_indices))
    starts = words.starts[word_indices] - 1
    ends = words.ends[word_indices] + 1
    counts = np.maximum(ends - starts - level + 1, 0)
    ngram_starts = concat_ranges(starts, counts)
    return words.hasher.spans(ngram_starts, ngram_starts + level).view(
        np.int64
    ) + level, parent_indices(counts)


def _to_feature_entries(
    languages: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = batch["feature"].to_pylist()
        offsets = lengths_to_offsets(list(map(len, features)))
        hashes = Words.at(
            to_code_points("".join(features)), offsets, offsets[:-1], offsets[1:]
        ).hashes
        language_ids = (
            pd.Index(languages).get_indexer(batch["lang"].to_pylist()).astype(np.int32)
        )
        keys = hashes.view(np.int64) + batch["level"].to_numpy()
        yield pa.record_batch(
            {"key": keys, "language": language_ids, "gain": batch["gain"]}
        )


def _split_by_frequency(
    entries: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split entries by feature into the most frequent (``limit`` at most) and the rest, if any.

    The cutoff comes from a histogram of a few hundred bins, to avoid sorting the whole vocabulary.
    """
    if entries.count() <= limit:
        return entries, None
    gain_bin = floor(
        F.max("gain").over(Window.partitionBy("key")) * _HISTOGRAM_BINS_PER_GAIN
    )
    binned = materialize(entries.withColumn("step", gain_bin))
    bins, bin_counts = zip(
        *sorted(binned.groupBy("step").count().collect(), reverse=True)
    )
    is_rare = (
        col("step") <= bins[np.searchsorted(np.cumsum(bin_counts), limit, "right")]
    )
    return binned.where(~is_rare).drop("step"), binned.where(is_rare).drop("step")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        while counters:
            lang, counts = counters.popitem()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "feature": pa.array(list(counts), pa.string()),
                    "count": np.fromiter(counts.values(), np.int64),
                }
            )

    for chunk in chunks(batches):
        words = split_by_char_class(chunk["text"], str.isalpha)
        normalized_text = words.symbols.tobytes().decode("utf-32-le")
        for lang, (start, end) in zip(
            chunk["lang"].to_pylist(), pairwise(words.origins)
        ):
            counters[lang].update(normalized_text[start:end].split())
        if sum(map(len, counters.values())) > _COUNTS_PER_TASK:
            yield from flush()
    yield from flush()


def _count_ngrams(word_counts: DataFrame, max_length: int) -> DataFrame:
    """Count n-grams of space-padded words, deriving shorter ones as prefixes of the longest."""
    padded = concat(lit(" "), "feature", lit(" "))
    longest_ngrams = regexp_extract_all(padded, lit(f"(?=(.{{1,{max_length}}}))."), 1)
    longest_counts = _sum_feature_counts(
        word_counts.withColumn("feature", explode(longest_ngrams))
    )
    with_levels = longest_counts.withColumn(
        "level", explode(sequence(lit(1), length("feature")))
    )
    return _sum_feature_counts(
        with_levels.withColumn("feature", left("feature", "level")).where(
            "feature != ' '"
        )
    )


def _sum_feature_counts(features: DataFrame) -> DataFrame:
    return features.groupBy("lang", "level", "feature").agg(
        F.sum("count").alias("count")
    )
