"""Run tests in parallel processes. On small tables, Spark's runtime is mostly query planning, which uses one core."""

import multiprocessing
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from multiprocessing.connection import Connection, wait

import pytest
from _pytest.runner import runtestprotocol

# Each worker starts its own Spark session and needs at least this many tests to justify the startup cost.
MIN_TESTS_PER_WORKER = 20


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--workers",
        type=int,
        default=min(os.cpu_count() // 2, 4),
        help="processes to run the tests in",
    )


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    config = session.config
    num_workers = min(
        config.getoption("workers"), len(session.items) // MIN_TESTS_PER_WORKER
    )
    if (
        num_workers < 2
        or config.option.collectonly
        or session.testsfailed
        or not hasattr(os, "fork")
    ):
        return None

    context = multiprocessing.get_context("fork")
    sorted_items = sorted(
        session.items, key=lambda item: item.get_closest_marker("slow") is None
    )
    next_index = context.Value("i")
    pipes = []
    num_finished = 0
    for _ in range(num_workers):
        parent_conn, child_conn = context.Pipe(duplex=False)
        context.Process(
            target=_run_worker,
            args=(config, _claim_items(sorted_items, next_index), child_conn),
        ).start()
        child_conn.close()
        pipes.append(parent_conn)

    for message in _receive_messages(pipes):
        report = config.hook.pytest_report_from_serializable(
            config=config, data=message
        )
        config.hook.pytest_runtest_logreport(report=report)
        num_finished += report.when == "teardown"
        if session.shouldfail:
            next_index.value = len(sorted_items)
    if num_finished < len(sorted_items):
        raise session.Failed(session.shouldfail or "a worker has died")
    return True


def _claim_items(items: list[pytest.Item], next_index) -> Iterator[pytest.Item]:
    """Atomically claim and yield test items that no other worker has claimed."""
    while True:
        with next_index.get_lock():
            index, next_index.value = next_index.value, next_index.value + 1
        if index >= len(items):
            return
        yield items[index]


def _run_worker(
    config: pytest.Config, items: Iterator[pytest.Item], pipe: Connection
) -> None:
    capture_manager = config.pluginmanager.getplugin("capturemanager")
    capture_manager.stop_global_capturing()
    capture_manager.start_global_capturing()
    for item, next_item in pairwise(chain(items, [None])):
        for report in runtestprotocol(item, log=False, nextitem=next_item):
            pipe.send(
                config.hook.pytest_report_to_serializable(config=config, report=report)
            )


def _receive_messages(pipes: list[Connection]) -> Iterator[dict]:
    while pipes:
        for pipe in wait(pipes):
            try:
                yield pipe.recv()
            except EOFError:
                pipes.remove(pipe)
