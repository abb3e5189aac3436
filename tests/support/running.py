"""Helpers for running test cases concurrently and inspecting Spark query plans and metrics."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from feira.sources import folders


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, test: Callable, run: Callable
) -> Iterator[Callable]:
    """Submit ``run`` to a thread pool with the parameters of each selected case of ``test``.

    Yields a function that takes a case's parameters and blocks until its result is available.
    """
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures: dict[frozenset, Future] = {
            frozenset(case.items()): pool.submit(run, **case) for case in cases
        }
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@dataclass
class Work:
    """Metrics from the Spark event log: rows read, shuffled and written, plus query plan nodes."""

    read: int = 0
    shuffled: int = 0
    written: int = 0
    nodes: list[str] = field(default_factory=list)

    def add(self, event: dict) -> None:
        if metrics := event.get("Task Metrics"):
            self.read += metrics["Input Metrics"]["Records Read"]
            self.shuffled += metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            self.written += metrics["Output Metrics"]["Records Written"]
        plans = (
            [event["sparkPlanInfo"]]
            if event["Event"].endswith("SQLExecutionStart")
            else []
        )
        for plan in plans:
            self.nodes.append(plan["simpleString"])
            plans.extend(plan["children"])


@contextmanager
def logged_work(spark: SparkSession, folder: Path) -> Iterator[Work]:
    """Log Spark events to a new folder and yield metrics that are populated when the block exits."""
    folder.mkdir()
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = Work()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "log").read_text().splitlines():
        metrics.add(json.loads(line))


@contextmanager
def own_scratch(spark: SparkSession, folder: Path) -> Iterator[Callable[[], int]]:
    """Redirect scratch tables to ``folder`` and yield a function returning their size in bytes."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "shared_folder", lambda _: folders.Folder(spark, folder))
        yield lambda: sum(path.stat().st_size for path in folder.rglob("*.parquet"))
