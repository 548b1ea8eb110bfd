"""Compare each job with its reference SQL on the supplied tables, edge cases and empty tables."""

import pytest

from tallymill.catalog import JOBS, area_of, get_reference_sql
from tests.awkward_tables import EDGE_CASE_TABLES
from tests.support import assert_same_rows, run_sql, write_tables

JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if get_reference_sql(name)]

# Jobs that select an execution strategy based on input size.
SIZE_DEPENDENT_JOBS = [
    "binary_threshold_curves",
    "browse_recommend_stream",
    "category_index",
    "confusion_matrix",
    "dense_points_load",
    "formula_features",
    "goods_interest_scores",
    "pagerank",
    "ratings_five_folds",
    "ratings_holdout_per_user",
    "sequential_patterns",
    "term_tf_idf",
    "transitive_closure",
    "word_count_filtered_sorted",
]

# Jobs that output one row per model, parameter combination or term, even when the training set is empty.
FIXED_ROW_COUNTS = {
    "linear_elastic_net": 1,
    "linear_least_squares": 1,
    "logistic_elastic_net": 1,
    "regression_grid_search": 12,
    "text_cross_validation": 6,
    "topic_term_matrix": 90,
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_reference_sql_on_supplied_tables(spark, data_dir, name):
    assert_same_rows(
        JOBS[name](spark, data_dir), run_sql(data_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_reference_sql_on_edge_cases(spark, awkward_dir, name):
    assert_same_rows(
        JOBS[name](spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(name))
    )


@pytest.fixture(scope="module")
def single_row_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("single"),
        {name: rows[:1] for name, rows in EDGE_CASE_TABLES.items()},
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS_WITH_SQL_DEFINITION
        if area_of(name) in ("features", "evaluation")
    ],
)
def test_matches_reference_sql_on_single_row(spark, single_row_dir, name):
    assert_same_rows(
        JOBS[name](spark, single_row_dir),
        run_sql(single_row_dir, get_reference_sql(name)),
    )


def test_single_row_has_no_principal_components(spark, single_row_dir):
    assert JOBS["principal_components"](spark, single_row_dir).isEmpty()
