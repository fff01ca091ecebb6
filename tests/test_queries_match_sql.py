"""Check that every query with a DuckDB reference statement returns the same results as it."""

from importlib import import_module

import pytest

from tests.support import (
    assert_matches_sql,
    run_checks_concurrently,
    create_adversarial_session,
)
from viewmill.catalog import get_package_queries

JOB_PACKAGES = ["plans", "features", "reports", "serving", "evaluation", "streaming"]
CASES = [
    (package, name, tables)
    for tables, packages in {
        "sample": JOB_PACKAGES,
        "awkward": [*JOB_PACKAGES, "steps"],
        "empty": JOB_PACKAGES,
    }.items()
    for package in packages
    for name in get_package_queries(package)
    if name != "stream_model_update"
]


@pytest.fixture(scope="module")
def compare(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check(package, name, tables):
        session = (
            create_adversarial_session(spark)
            if tables == "awkward"
            else spark.newSession()
        )
        result_df = get_package_queries(package)[name](session, data_dirs[tables])
        reference_sql = getattr(import_module(f"viewmill.{package}.sql"), name.upper())
        assert_matches_sql(result_df, reference_sql, data_dirs[tables])

    yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize(("package", "name", "tables"), CASES)
def test_query_matches_sql(compare, package, name, tables):
    compare(package=package, name=name, tables=tables)
