"""Test that iterative operators return the same rows when shuffle output is lost mid-run."""

import pytest

from tests.support import rows
from tourledger.llm.queries import (
    documents_without_repeated_lines,
    near_duplicate_groups,
)


@pytest.mark.parametrize(
    "query", [documents_without_repeated_lines, near_duplicate_groups]
)
def test_results_are_stable_across_stage_retries_and_partition_counts(
    request, spark, sample, configure, query
):
    expected = rows(query(spark, sample))
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    request.getfixturevalue("losing_shuffles")
    assert rows(query(spark, sample)) == expected
