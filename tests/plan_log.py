"""Inspect every plan a job executed, including those triggered by writes and checkpoints."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

# Cartesian and nested loop joins, row-at-a-time Python UDFs, and pandas UDFs that load an entire group.
UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "FlatMapGroupsInPandas",
}


class PlanLog:
    """Reader for the Spark event log entries written since this object was created."""

    def __init__(self, spark: SparkSession, event_dir: Path):
        self._bus = spark.sparkContext._jsc.sc().listenerBus()
        self._bus.waitUntilEmpty()
        (self._file,) = event_dir.glob("local-*")
        self._start = self._file.stat().st_size

    def _events(self) -> Iterator[dict]:
        self._bus.waitUntilEmpty()
        with self._file.open("rb") as log:
            log.seek(self._start)
            yield from (
                json.loads(line)
                for line in log
                if line.startswith(b'{"Event"') and line.endswith(b"\n")
            )

    def operators(self) -> list[dict]:
        nodes = [
            event["sparkPlanInfo"]
            for event in self._events()
            if "sparkPlanInfo" in event
        ]
        for node in nodes:
            nodes += node["children"]
        return nodes

    def most_rows_shuffled_to_a_task(self) -> int:
        tasks = (
            event["Task Metrics"] for event in self._events() if "Task Metrics" in event
        )
        return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)

    def largest_task_share(self, min_rows: int) -> float:
        """Return the largest fraction of a stage's shuffle records read by one task with at least `min_rows` rows."""
        stages = defaultdict(list)
        for event in (event for event in self._events() if "Task Metrics" in event):
            stages[event["Stage ID"]].append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
        return max(
            (
                max(counts) / sum(counts)
                for counts in stages.values()
                if max(counts) >= min_rows
            ),
            default=0,
        )

    def task_total(self, section: str, metric: str) -> int:
        return sum(
            event["Task Metrics"][section][metric]
            for event in self._events()
            if "Task Metrics" in event
        )

    def assert_scalable(self) -> None:
        operators = self.operators()
        assert operators
        assert not UNSCALABLE_OPERATORS & {node["nodeName"] for node in operators}
        for window in (node for node in operators if node["nodeName"] == "Window"):
            source = window
            while source["nodeName"] != "Exchange" and len(source["children"]) == 1:
                (source,) = source["children"]
            assert "SinglePartition" not in source["simpleString"], window[
                "simpleString"
            ]
