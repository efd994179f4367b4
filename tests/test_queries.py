"""Test queries against their reference SQL, where defined, on realistic, adversarial and empty datasets."""

import pytest

from feedmart.queries import discover_queries, get_reference_sql
from tests.support import hostile
from tests.support.sql import assert_same_result, run_sql

pytestmark = pytest.mark.usefixtures("side_by_side")

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def folders(data_root, hostile_folder, tmp_path_factory):
    empty_dataset_dir = hostile.write_dataset(tmp_path_factory.mktemp("empty"), {})
    return {
        "realistic": str(data_root / "sf0.01"),
        "hostile": hostile_folder,
        "empty": empty_dataset_dir,
    }


@pytest.mark.parametrize("dataset", ["realistic", "hostile", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(
    spark, session_as_if_large, folders, name, dataset
):
    query = QUERIES[name]
    dataset_dir = folders[dataset]
    session = session_as_if_large if dataset == "hostile" else spark
    assert_same_result(
        query(session, dataset_dir).toArrow(),
        run_sql(dataset_dir, get_reference_sql(query)),
    )


def test_only_queries_without_exact_expected_results_lack_reference_sql():
    assert set(QUERIES) - set(WITH_SQL) == {
        "approx_loaded_ids",
        "approx_metric_quantiles",
        "approx_refetch_leaders",
        "cost_forecast",
        "preview_model",
        "review_sample",
        "views_regression",
    }
