"""Check each job's schema, and its rows against worked examples, reference SQL or a Python reference model."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from configparser import ConfigParser
from importlib import import_module
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from geosluice import queries
from geosluice.queries import files_sql, layers_sql, state_sql, street_maps_sql
from tests import worked_examples
from tests.model import feed_jobs, store_jobs, street_map_jobs
from tests.support import assert_rows, load_tables, run_sql, write_table

JOBS = {
    name: function
    for module in pkgutil.iter_modules(queries.__path__, "geosluice.queries.")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name and not name.startswith("_")
}
REFERENCE_SQL = {
    name.lower(): sql
    for module in (files_sql, layers_sql, state_sql, street_maps_sql)
    for name, sql in vars(module).items()
    if name.lower() in JOBS
}
REFERENCE_MODELS = {
    name: function
    for module in (feed_jobs, store_jobs, street_map_jobs)
    for name, function in vars(module).items()
    if name in JOBS
}
JOB_CONTRACTS = ConfigParser()
JOB_CONTRACTS.read(Path(__file__).with_name("result_columns.ini"))


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for name, rows in worked_examples.INPUT_TABLES.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


@pytest.fixture(scope="module")
def run(request, spark):
    """Yield a lookup for a job's data folder and result. Selected jobs run concurrently to speed up the suite."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (params["tables"], params["name"]) for params in selected_params
    )
    folders = {tables: request.getfixturevalue(tables) for tables, _ in cases}
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (tables, name): pool.submit(JOBS[name], spark, folders[tables])
            for tables, name in cases
        }
        yield lambda tables, name: (folders[tables], futures[tables, name].result())
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("tables", ["worked"])
def test_job_matches_worked_example(run, tables, name):
    assert_rows(run(tables, name)[1], worked_examples.EXPECTED_RESULTS[name])


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_reference_sql(run, tables, name):
    folder, result_df = run(tables, name)
    expected_columns, expected_rows = run_sql(folder, REFERENCE_SQL[name])
    assert result_df.columns == expected_columns
    assert_rows(result_df, expected_rows)


@pytest.mark.parametrize("name", sorted(REFERENCE_MODELS, reverse=True))
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_reference_model(run, tables, name):
    folder, result_df = run(tables, name)
    assert_rows(result_df, REFERENCE_MODELS[name](load_tables(folder)))


@pytest.mark.parametrize("name", JOB_CONTRACTS["columns"])
@pytest.mark.parametrize("tables", ["sample"])
def test_job_schema_matches_contract(run, tables, name):
    expected_schema = StructType.fromDDL(JOB_CONTRACTS["columns"][name])
    assert run(tables, name)[1].dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
