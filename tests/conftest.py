import contextlib
import functools
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from landloom import cli
from landloom.queries.by_name import all_queries
from landloom.runtime import build_session, with_settings
from landloom.sources.releases import list_releases
from tests import awkward, scrambled


def pytest_addoption(parser):
    parser.addoption(
        "--samples",
        default="awkward,sf0.001",
        help="data to run the queries on: awkward, scrambled<seed>, or folders in $TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "sample" in metafunc.fixturenames:
        metafunc.parametrize(
            "sample", metafunc.config.getoption("--samples").split(",")
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "Europe/Vienna",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def folder_of(awkward_dir, tmp_path_factory):
    @functools.cache
    def get_sample_dir(sample):
        if sample.startswith("scrambled"):
            return scrambled.write_tables(tmp_path_factory.mktemp(sample), seed=sample)
        return (
            awkward_dir
            if sample == "awkward"
            else f"{os.environ['TEST_DATA_DIR']}/{sample}"
        )

    return get_sample_dir


@pytest.fixture(scope="session")
def result_of(request, spark, folder_of):
    """Provide a cached lookup of results by query and sample, precomputing the parametrized pairs."""
    queries, futures = all_queries(), {}

    with ThreadPoolExecutor(6) as pool:

        def submit(query, sample):
            if (query, sample) not in futures:
                sample_dir = folder_of(sample)
                query_future = pool.submit(
                    lambda: queries[query](spark, sample_dir).toArrow()
                )
                futures[query, sample] = query_future
            return futures[query, sample]

        for item in request.session.items:
            params = item.callspec.params if hasattr(item, "callspec") else {}
            if {"query", "sample"} <= params.keys():
                submit(params["query"], params["sample"])
        for future in futures.values():
            future.exception()
        yield lambda query, sample="awkward": submit(query, sample).result()


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark session settings for one test."""
    with contextlib.ExitStack() as stack:
        yield lambda settings: stack.enter_context(with_settings(spark, settings))


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Provide a CLI runner that expands ``$D`` to the data directory and ``$T`` to a temp directory."""

    def run_command(command, output="out"):
        command_line = command.replace("$D", awkward_dir).replace("$T", str(tmp_path))
        cli.main([*command_line.split(), "--output", str(tmp_path / output)])
        return (list_releases(spark, str(tmp_path / output)) or [None])[-1]

    return run_command
