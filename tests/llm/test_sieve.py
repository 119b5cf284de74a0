from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif, struct

from plantledger.llm.sieve import BloomFilter
from plantledger.llm.tables import BROADCAST_BYTES_CONF, join_lookup, digest


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).select("id", digest("id").alias("key"))
    bloom_filter = BloomFilter.of(
        df.filter("id < 5000").select("key"), 5000, max_bytes=1 << 20
    )
    candidates, unmatched = (
        {row.id for row in part.collect()} for part in bloom_filter.split(df)
    )
    assert unmatched == set(range(50_000)) - candidates
    assert candidates >= set(range(5000)) and len(candidates) < 5000 + 0.02 * 45_000


def test_bloom_filter_is_not_built_when_it_would_saturate(spark):
    assert BloomFilter.of(spark.range(100_000), 100_000, max_bytes=2000) is None
    assert BloomFilter.of(spark.range(1), 1, max_bytes=0) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", [0, 2000, 1 << 20], ids=["shuffled", "sieved", "broadcast"]
)
def test_join_lookup_matches_plain_join_for_every_strategy(spark, setting, limit, how):
    setting(BROADCAST_BYTES_CONF, limit)
    key = nullif(col("id") % 5000, lit(7)).alias("key")
    df = spark.range(6000).select(
        struct((col("id") % 2).alias("key")).alias("row"), key
    )
    lookup_df = spark.range(0, 5000, 7).select(key, col("id").alias("finding"))
    expected = df.join(lookup_df, "key", how)
    actual = join_lookup(df, lookup_df, ["key"], how).select(expected.columns)
    assert Counter(actual.collect()) == Counter(expected.collect())
