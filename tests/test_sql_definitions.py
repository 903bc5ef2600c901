"""Check that every query with a SQL definition returns the same result as that SQL."""

import pytest

from subtide.operators.joins import salted_join
from subtide.queries.catalog import QUERIES
from subtide.queries.definitions import sql_definition, sql_files
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    run_queries,
    settings,
)

QUERIES_WITH_SQL = {
    name: query for name, query in QUERIES.items() if name in sql_files()
}

# Expected row counts for table-level summary queries, which return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "average_engagement": 1,
    "cast_loss_audit": 11,
    "engagement_churn_gap": 1,
    "executive_summary": 1,
    "global_churn": 1,
    "key_integrity_audit": 3,
    "payment_failure_rate": 1,
    "silver_load_metrics": 1,
    "successful_amount": 1,
    "summary_labels": 1,
    "total_revenue": 1,
}


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_queries(spark, QUERIES_WITH_SQL, sample_dir)


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    """Run queries on edge-case data with a large UTC offset and thresholds low enough to salt a four-row key."""
    spark_conf = {
        **CLUSTER_LIKE_SETTINGS,
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    with settings(spark, spark_conf), pytest.MonkeyPatch.context() as patch:
        patch.setitem(salted_join.__kwdefaults__, "rows_per_salt", 3)
        patch.setitem(salted_join.__kwdefaults__, "max_broadcast_rows", 0)
        return run_queries(spark, QUERIES_WITH_SQL, odd_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return run_queries(spark, QUERIES, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(name, on_sample, sample_dir):
    assert_matches_sql(on_sample[name], sql_definition(name), sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data_across_partitions(name, on_odd_rows, odd_dir):
    assert_matches_sql(on_odd_rows[name], sql_definition(name), odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_row_count_on_empty_tables(name, on_empty_tables):
    _, rows = on_empty_tables[name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
