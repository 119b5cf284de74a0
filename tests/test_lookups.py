"""Test lookups on sorted table copies, which track every write and are never read while stale."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
from plantledger.plans.writes.inserts import validated_insert
from plantledger.plans.writes.loading import clustered_write
from plantledger.sources.dataset import Dataset
from tests.support import day


def count_rows_in_matching_row_groups(df, column, value):
    """Count the rows in the input row groups whose min/max statistics cover the value."""
    row_count = 0
    for file_uri in df.inputFiles():
        metadata = pq.read_metadata(urlparse(file_uri).path)
        for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
            stats = row_group.column(metadata.schema.names.index(column)).statistics
            row_count += row_group.num_rows * (stats.min <= value <= stats.max)
    return row_count


def test_bloom_filter_skips_row_groups_for_absent_key_within_min_max_range(
    spark, plant, setting
):
    source = plant(
        employees=[(n, f"Orla {2 * n:05d}", "Finch", None) for n in range(5000)]
    )
    clustered_write(spark, source, source)

    def count_scanned_rows(name):
        employees_df = Dataset.open(spark, source).for_lookup("employees_by_name")
        matches_df = employees_df.filter(f"name = '{name}'")
        matches_df.collect()
        assert count_rows_in_matching_row_groups(matches_df, "name", name) > 0
        scan = matches_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows("Orla 04243") == 0 < count_scanned_rows("Orla 04242")
    setting("parquet.filter.bloom.enabled", False)
    assert count_scanned_rows("Orla 04243") > 0
