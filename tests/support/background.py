"""Run small queries concurrently, since running them serially leaves most cores idle."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from bylines.sources.scratch import materialize


def get_selected_param_values(
    request: pytest.FixtureRequest, param_name: str
) -> set[str]:
    """Return the values of ``param_name`` across the selected tests in the requesting module."""
    specs = (
        getattr(i, "callspec", None)
        for i in request.session.items
        if i.path == request.path
    )
    return {
        spec.params[param_name] for spec in specs if spec and param_name in spec.params
    }


@contextmanager
def running(
    spark: SparkSession, data_dir: str, queries: Mapping[str, Callable[..., DataFrame]]
) -> Iterator[dict[str, Future]]:
    """Run ``queries`` on ``data_dir`` in a thread pool and yield their futures by query name."""

    def run_query(query: Callable[..., DataFrame]) -> DataFrame:
        return materialize(query(spark, data_dir))

    pool = ThreadPoolExecutor(5)
    try:
        yield {name: pool.submit(run_query, query) for name, query in queries.items()}
    finally:
        pool.shutdown(cancel_futures=True)
