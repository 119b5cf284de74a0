"""Validate change data capture (CDC) feeds and merge them into their target tables.

An insert uses its new row image, a delete its old image and an update both. Each used image becomes
an *image row* (a leg), with ``sign`` -1 for the removed row and 1 for the added row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from plantledger.operators.joins import (
    broadcast_if_short,
    with_match_flag,
    lookup,
    semi_join,
    union_all,
    find_missing_keys,
)
from plantledger.operators.key_filters import prefilter_by_keys
from plantledger.operators.ordered import BlockOrdering
from plantledger.schema import ChangeFeed
from plantledger.sources.scratch import materialize, materialize_all

_OP_WITHOUT_IMAGE = {"old": "I", "new": "D"}


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated_df.filter(col("reason").isNull()).drop("reason")


def refused(validated_df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection ``reason``."""
    return validated_df.filter(col("reason").isNotNull())


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop redelivered changes, keeping one row per ``seq``."""
    return changes.dropDuplicates(["seq"])


def invalid_change_reason(feed: ChangeFeed) -> Column:
    """Return the reason a change is malformed regardless of table contents, or null if none."""

    def has_null_field_sql(image: str) -> str:
        return " OR ".join(f"{image}_{name} IS NULL" for name in feed.table.columns)

    not_positive_sql = " OR ".join(
        f"new_{f.name} <= 0" for f in feed.table.fields if f.positive
    )
    return expr(
        f"""CASE WHEN op NOT IN ('I', 'U', 'D') THEN 'bad_op'
                 WHEN op <> 'I' AND ({has_null_field_sql("old")}) THEN 'missing_field'
                 WHEN op <> 'D' AND ({has_null_field_sql("new")}) THEN 'missing_field'
                 WHEN op <> 'D' AND ({not_positive_sql or "false"}) THEN 'not_positive' END"""
    )


def legs(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Explode well-formed changes into image rows: seq, changed_at, op, sign and table columns."""
    return explode_change_images(
        changes.filter(invalid_change_reason(feed).isNull()), feed.table.columns
    )


def explode_change_images(
    changes: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Return one row per used image, with its ``columns`` and the change's ``passthrough_cols``."""

    def image_struct_sql(image: str, sign: int) -> str:
        return f"struct({sign} AS sign, {', '.join(f'{image}_{c} AS {c}' for c in columns)})"

    inline_sql = (
        f"inline(array({image_struct_sql('old', -1)}, {image_struct_sql('new', 1)}))"
    )
    image_rows = changes.selectExpr(
        "seq", "changed_at", "op", inline_sql, *passthrough_cols
    )
    return image_rows.filter("op <> if(sign > 0, 'D', 'I')")


def validate_image_references(
    changes: DataFrame,
    feed: ChangeFeed,
    reference_tables: Mapping[str, DataFrame],
    images: Sequence[str],
) -> DataFrame:
    """Set ``reason`` on changes that reference a missing key, keeping any existing reason.

    ``reference_tables`` maps rejection reasons, in order of precedence, to tables in which each of
    the used ``images`` must match a row on their shared columns. The missing keys are materialized
    first, so the changes are joined only against those. ``changes`` should be cheap to re-read.
    """

    def find_unknown_keys(reference_df: DataFrame) -> DataFrame:
        key_cols = _shared_columns(reference_df, feed)
        referenced_keys = union_all(
            changes.filter(_uses_image_sql(image)).selectExpr(
                *[f"{image}_{name} AS {name}" for name in key_cols]
            )
            for image in images
        )
        return find_missing_keys(referenced_keys, reference_df, key_cols)

    unknown_key_dfs = materialize_all(
        *map(find_unknown_keys, reference_tables.values())
    )
    for reason, unknown_keys in zip(
        reference_tables, map(broadcast_if_short, unknown_key_dfs)
    ):
        for image in images:
            key_cols = [f"{image}_{name}" for name in unknown_keys.columns]
            is_unknown_sql = " OR ".join(
                ["_unknown", *[f"{name} IS NULL" for name in key_cols]]
            )
            new_reason = when(
                expr(f"{_uses_image_sql(image)} AND ({is_unknown_sql})"), reason
            )
            flagged = with_match_flag(
                changes, unknown_keys.toDF(*key_cols), key_cols, "_unknown"
            )
            changes = flagged.withColumn("reason", coalesce("reason", new_reason)).drop(
                "_unknown"
            )
    return changes


def validate_changes(
    changes: DataFrame, feed: ChangeFeed, reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``reason``, set for changes that are malformed or fail ``validate_image_references``."""
    return validate_image_references(
        changes.withColumn("reason", invalid_change_reason(feed)),
        feed,
        reference_tables,
        list(_OP_WITHOUT_IMAGE),
    )


def explode_and_validate_changes(
    changes: DataFrame, feed: ChangeFeed, reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Explode well-formed changes into image rows after ``validate_image_references`` on both images.

    Each image row is enriched with the other columns of its single match in each of the
    ``reference_tables``.
    """
    well_formed = changes.filter(invalid_change_reason(feed).isNull()).withColumn(
        "reason", lit(None).cast("string")
    )
    validated_df = validate_image_references(
        well_formed, feed, reference_tables, list(_OP_WITHOUT_IMAGE)
    )
    image_rows = explode_change_images(validated_df, feed.table.columns, "reason")
    for reference_df in reference_tables.values():
        if (key_cols := _shared_columns(reference_df, feed)) != reference_df.columns:
            image_rows = lookup(image_rows, reference_df, key_cols)
    return image_rows.select(*image_rows.drop("reason").columns, "reason")


def get_quarantined_changes(
    changes: DataFrame, feed: ChangeFeed, validated_images: DataFrame | None = None
) -> DataFrame:
    """Return each change that is malformed or has a rejected image row once, with its ``reason``."""
    quarantined = refused(changes.withColumn("reason", invalid_change_reason(feed)))
    if validated_images is not None:
        reasons = materialize(
            refused(validated_images).select("seq", "reason").distinct()
        )
        candidates = prefilter_by_keys(changes, reasons, ["seq"])
        quarantined = quarantined.union(lookup(candidates, reasons, ["seq"], "inner"))
    return deduplicate_changes(quarantined)


def get_latest_values(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest value for each changed key, or null if the key ends up deleted.

    This is a plain aggregation, so it also runs on a stream and is unaffected by out-of-order or
    duplicate delivery.
    """
    upsert_seq = when(col("sign") > 0, col("seq"))
    # An update removes its old image before adding the new one, so a key present in both is kept.
    latest_value = when(
        F.max(upsert_seq) == F.max("seq"), max_by(feed.value, upsert_seq)
    )
    return (
        legs(changes, feed).groupBy(*feed.table.key).agg(latest_value.alias(feed.value))
    )


def find_state_conflicts(
    stored_df: DataFrame, changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Return ``seq``, ``problem`` and prior value for image rows that conflict with their key's state."""
    key_cols = list(feed.table.key)
    value = col(feed.value)
    image_rows = materialize(legs(changes, feed).drop("changed_at", "op").distinct())
    # Stored rows have a null seq, so they sort before the changes to their key.
    affected_rows = semi_join(
        stored_df, image_rows.select(*key_cols).distinct(), key_cols
    ).withColumn("sign", lit(1))
    is_new_image = col("sign") > 0
    prior_value = col("held.value")
    history = BlockOrdering.sampled(image_rows, key_cols, ["seq", "sign"]).running(
        union_all([image_rows, affected_rows]),
        previous={"held": struct(when(is_new_image, value).alias("value"))},
    )
    problem = (
        when(is_new_image, when(prior_value.isNotNull(), "key_taken"))
        .when(prior_value.isNull(), "missing_row")
        .when(prior_value != value, "stale_image")
    )
    checked_df = history.select(
        "seq", problem.alias("problem"), prior_value.alias(f"found_{feed.value}")
    )
    return checked_df.dropna(subset="problem")


def _uses_image_sql(image: str) -> str:
    return f"op <> '{_OP_WITHOUT_IMAGE[image]}'"


def _shared_columns(df: DataFrame, feed: ChangeFeed) -> list[str]:
    return [name for name in df.columns if name in feed.table.columns]
