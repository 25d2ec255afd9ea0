"""Tests that jobs return the same rows when shuffle output is lost, as on executor failure."""

import pytest

from tests.support import assert_matches_sql
from tourledger.jobs import JOBS
from tourledger.operators.sequences import HOT_GROUP_ROWS_CONF
from tourledger.sqltext import load_sql


@pytest.mark.parametrize(
    "name",
    ["assign_keys", "client_statements", "load_users", "traveler_identity_clusters"],
)
def test_results_are_unchanged_after_stage_recomputation(
    spark, sample, configure, losing_shuffles, name
):
    configure(
        {
            HOT_GROUP_ROWS_CONF: "10",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert assert_matches_sql(JOBS[name](spark, sample), sample, load_sql(name)) > 0
