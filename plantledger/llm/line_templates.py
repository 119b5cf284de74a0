"""Remove boilerplate lines that match templates shared across documents.

Lines are parsed like log messages, with a fixed-depth tree (He, Zhu, Zheng and Lyu, "Drain", 2017):
the token count and the leading tokens select a leaf, and lines in a leaf that agree on most other
tokens share a template, in which the remaining tokens are variable fields.

A leaf's lines are never collected for comparison, since one leaf may hold most of the corpus.
Instead, each line emits a few candidate templates, which are then counted. One is *learned* from
the frequency of each token at its position in the leaf. The others treat fixed spans of the line
as wildcards. The result is independent of line order and partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from plantledger.llm.arrays import (
    SpanHasher,
    chunks,
    to_list_array,
    list_sums,
    mix64,
    lengths_to_offsets,
)
from plantledger.llm.expressions import bind_once, one_based_indices
from plantledger.llm.tables import (
    join_lookup,
    select_keyed_bytes,
    map_batches,
    join_document_results,
)
from plantledger.llm.words import NEWLINE, Words, split_on_whitespace, is_between
from plantledger.operators.joins import lookup, union_all
from plantledger.sources.scratch import materialize, scratch_scope

_LINES_SCHEMA = (
    "document struct<high long, low long>, doc_id long, row long, line int, "
    "fits array<struct<template long, is_new boolean>>, tokens binary"
)
_TOKEN_BYTES = 4


@dataclass(frozen=True)
class TemplateTree:
    """Parser that generalises lines into templates.

    Lines are tokenized on whitespace. A token containing a digit, ``@`` or ``/`` is always a
    variable field, unless every token in the line is like that. The tokens after the leading ones
    are split into ``parts`` equal parts. Any ``variable_parts`` of them may also be variable,
    provided that ``min_constants`` constant tokens remain.

    That is too coarse for short lines, so variable fields are also learned for lines of up to
    ``learned_tokens`` tokens. A token is variable if it is rare at its position in the leaf, or
    less than half as frequent as the line's median token. At least half of the tokens must be
    constant. Fewer than ``min_constants`` constants may match by chance, so they count only if they
    occur in most lines with the same length and first token.
    """

    leading_tokens: int = 2
    parts: int = 5
    variable_parts: int = 2
    min_constants: int = 5
    learned_tokens: int = 24

    def parse(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per non-blank line. ``is_new`` flags each template once per document."""
        for chunk in chunks(batches):
            words = split_on_whitespace(chunk["text"], fold_case=False)
            line_offsets = words.line_offsets()
            row_indices = words.texts_of(line_offsets[:-1])
            is_constant = _constant_token_mask(words, line_offsets)
            templates = self._templates(words, line_offsets, is_constant)
            is_new = ~pd.Index(
                (templates + row_indices[:, None].astype(np.uint64)).ravel()
            ).duplicated()
            candidates = pa.record_batch(
                {"template": templates.ravel().view(np.int64), "is_new": is_new}
            )
            candidate_offsets = np.arange(len(line_offsets)) * templates.shape[1]
            newlines = np.flatnonzero(words.symbols == NEWLINE)
            line_index, doc_first_line = np.searchsorted(
                newlines, [words.starts[line_offsets[:-1]], words.origins[row_indices]]
            )
            yield (
                chunk.drop_columns("text")
                .take(row_indices)
                .append_column(
                    "line", pa.array(line_index - doc_first_line + 1, pa.int32())
                )
                .append_column(
                    "fits",
                    to_list_array(candidates.to_struct_array(), candidate_offsets),
                )
                .append_column(
                    "tokens", self._tokens(words.hashes * is_constant, line_offsets)
                )
            )

    def _tokens(self, hashes: np.ndarray, line_offsets: np.ndarray) -> pa.Array:
        """Return each line's packed token hashes, or null if it is ineligible for learning."""
        token_counts = np.diff(line_offsets)
        byte_offsets = (line_offsets * _TOKEN_BYTES).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(hashes.astype(f"u{_TOKEN_BYTES}")),
        ]
        is_eligible = (token_counts > self.leading_tokens) & (
            token_counts <= self.learned_tokens
        )
        return pc.if_else(
            is_eligible,
            pa.Array.from_buffers(pa.binary(), len(token_counts), buffers),
            None,
        )

    def _templates(
        self, words: Words, line_offsets: np.ndarray, is_constant: np.ndarray
    ) -> np.ndarray:
        """Return each line's candidate template hashes, one per combination of variable parts."""
        starts = line_offsets[:-1]
        token_counts = np.diff(line_offsets)
        hasher = SpanHasher(words.hashes * is_constant)
        n_leading = np.minimum(token_counts, self.leading_tokens)
        leaf_hashes = mix64(
            hasher.spans(starts, starts + n_leading) + token_counts.astype(np.uint64)
        )

        part_indices = np.arange(self.parts + 1)
        bounds = (starts + n_leading)[:, None] + (token_counts - n_leading)[
            :, None
        ] * part_indices // self.parts
        part_hashes = mix64(
            hasher.spans(bounds[:, :-1], bounds[:, 1:])
            + part_indices[1:].astype(np.uint64)
        )
        part_hashes *= np.diff(bounds) > 0
        constant_cumsum = lengths_to_offsets(is_constant)

        combos = np.array(
            list(combinations(range(self.parts), self.variable_parts)), np.int64
        )
        remaining_constants = np.diff(constant_cumsum[line_offsets])[:, None] - np.diff(
            constant_cumsum[bounds]
        )[:, combos].sum(axis=2)
        variable_hashes = part_hashes[:, combos].sum(axis=2) * (
            remaining_constants >= self.min_constants
        )
        return mix64((leaf_hashes + part_hashes.sum(axis=1))[:, None] - variable_hashes)


def drop_template_lines(
    docs: DataFrame,
    min_docs: int = 10,
    keep_first: bool = False,
    tree: TemplateTree = TemplateTree(),
    count_as: str | None = None,
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_docs`` rows.

    Lines are split on ``\\n``. With ``keep_first``, a template's lines are kept in the document
    with the smallest non-null ``doc_id``. ``count_as`` names a column for the number of lines
    dropped. All rows and other columns are preserved, as are blank lines and null texts. A template
    counts once per row, however often it occurs there; duplicate rows each count. Parsing a text
    takes about 30 times its size in memory, and more if its lines are very short.
    """
    with scratch_scope() as materialize_result:
        rows = select_keyed_bytes(docs).withColumn("row", monotonically_increasing_id())
        lines = materialize(map_batches(rows, tree.parse, _LINES_SCHEMA))
        short_lines = lines.where("tokens IS NOT NULL").drop("fits")
        templates = materialize(
            _learn_templates(short_lines.select("tokens"), tree, min_docs)
        )
        learned_matches = join_lookup(short_lines, templates, ["tokens"], "inner").drop(
            "tokens"
        )
        span_matches = lines.select("document", "doc_id", "line", inline("fits"))
        matches = union_all([span_matches, learned_matches])
        frequent_templates = materialize(
            union_all(
                [span_matches.where("is_new"), learned_matches.drop("line").distinct()]
            )
            .groupBy("template")
            .agg(count("*").alias("docs"), F.min("doc_id").alias("first_doc"))
            .where(col("docs") >= min_docs)
            .select("template", when(lit(keep_first), col("first_doc")).alias("keeper"))
        )
        lines_to_drop = materialize_result(
            join_lookup(matches, frequent_templates, ["template"], "inner")
            .where("(doc_id = keeper) IS NOT TRUE")
            .groupBy("document")
            .agg(collect_set("line").alias("lines"))
        )
    text = col("row.text").cast("string")
    line_numbers = col("lines")
    cleaned_text = when(line_numbers.isNull(), text).otherwise(
        _remove_lines(text, line_numbers)
    )
    row = col("row").withField("text", cleaned_text)
    if count_as:
        row = row.withField(count_as, zeroifnull(array_size(line_numbers)).cast("long"))
    return (
        join_document_results(docs, lines_to_drop)
        .select(row.alias("row"))
        .select("row.*")
    )


def _learn_templates(lines: DataFrame, tree: TemplateTree, min_count: int) -> DataFrame:
    """Return the learned ``template`` for each distinct ``tokens`` value that has one.

    A token is rare if it occurs fewer than ``min_count`` times at its position in its leaf.
    """
    n_tokens = expr(f"int(length(tokens) / {_TOKEN_BYTES})")
    n_leading = tree.leading_tokens

    def node_key(depth: int) -> Column:
        return xxhash64(n_tokens, substring("tokens", 1, depth * _TOKEN_BYTES))

    def join_frequent_counts(df: DataFrame, key: Column, count_col: str) -> DataFrame:
        keyed = df.withColumn("key", key)
        key_counts = (
            keyed.groupBy("key")
            .agg(F.sum("count").alias(count_col))
            .where(col(count_col) >= min_count)
        )
        return join_lookup(keyed, materialize(key_counts), ["key"], "inner").drop("key")

    distinct_lines = join_frequent_counts(
        materialize(lines.groupBy("tokens").count()), node_key(1), "in_branch"
    )
    distinct_lines = materialize(
        join_frequent_counts(distinct_lines, node_key(n_leading), "in_leaf")
    )
    positions = distinct_lines.select(
        "tokens", "count", explode(sequence(lit(n_leading), n_tokens - 1))
    )
    token = substring("tokens", col("col") * _TOKEN_BYTES + 1, _TOKEN_BYTES)
    token_key = xxhash64(node_key(n_leading), "col", token)
    frequent_tokens = join_frequent_counts(positions, token_key, "uses").groupBy(
        "tokens"
    )
    frequent_tokens = frequent_tokens.agg(
        collect_list(struct("uses", token_key.alias("cell"))).alias("cells")
    )

    leaf_stats = struct(col("in_leaf").alias("uses"), node_key(n_leading).alias("cell"))
    token_stats = concat(
        array_repeat(leaf_stats, n_leading), coalesce("cells", array())
    )
    median = get(sort_array("cells.uses", asc=False), ((n_tokens - 1) / 2).cast("int"))
    is_branch_majority = 2 * array_min("constants.uses") > col("in_branch")
    return (
        lookup(distinct_lines, frequent_tokens, ["tokens"])
        .withColumn("cells", token_stats)
        .withColumn("median", median)
        .withColumn(
            "constants", F.filter("cells", lambda cell: 2 * cell.uses >= col("median"))
        )
        .where((size("constants") >= tree.min_constants) | is_branch_majority)
        .select("tokens", xxhash64(sort_array("constants.cell")).alias("template"))
    )


def _constant_token_mask(words: Words, line_offsets: np.ndarray) -> np.ndarray:
    variable_positions = np.flatnonzero(
        is_between(words.symbols, "/", "9") | (words.symbols == ord("@"))
    )
    is_constant = np.ones(len(words.hashes), bool)
    is_constant[np.searchsorted(words.starts, variable_positions, "right") - 1] = False
    return is_constant | np.repeat(
        list_sums(is_constant, line_offsets) == 0, np.diff(line_offsets)
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(one_based_indices(size(lines)), line_numbers)
        return array_join(
            transform(remaining_numbers, lambda number: element_at(lines, number)), "\n"
        )

    return bind_once(split(text, "\n"), join_remaining_lines)
