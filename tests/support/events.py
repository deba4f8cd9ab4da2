"""Read executed query plans and task metrics from the Spark event log."""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

# Sessions are tagged through a config key because the event log records each execution's modified
# configs, and streaming micro-batches inherit their session's configs.
_TAG = "roomtide.test.tag"


def event_log_settings(folder: Path) -> dict[str, str]:
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }


def _walk_plan(plan: dict) -> Iterator[str]:
    yield plan["simpleString"]
    for child in plan["children"]:
        yield from _walk_plan(child)


class EventLog:
    """Tail the Spark event log and group query plans and task metrics by session tag."""

    def __init__(self, spark: SparkSession):
        self._spark, self._position = spark, 0
        log_dir = spark.sparkContext.getConf().get("spark.eventLog.dir")
        (self._file,) = Path(log_dir).glob("[!.]*")
        self._tag_of_execution = {}
        self._tag_of_stage = {}
        self._plans = defaultdict(dict)
        self._rows_read = Counter()
        self._shuffled = defaultdict(list)

    def new_session(self) -> tuple[SparkSession, str]:
        """Return a new session and the tag that identifies its executions in the log."""
        session = self._spark.newSession()
        tag = uuid.uuid4().hex
        session.conf.set(_TAG, tag)
        return session, tag

    def _note(self, event: dict) -> None:
        if "sparkPlanInfo" in event:
            tag = event.get("modifiedConfigs", {}).get(_TAG)
            tag = self._tag_of_execution.setdefault(str(event["executionId"]), tag)
            self._plans[tag][event["executionId"]] = tag and list(
                _walk_plan(event["sparkPlanInfo"])
            )
        elif event["Event"] == "SparkListenerStageSubmitted":
            tag = self._tag_of_execution.get(
                event["Properties"].get("spark.sql.execution.id")
            )
            self._tag_of_stage[event["Stage Info"]["Stage ID"]] = tag
        elif metrics := event.get("Task Metrics"):
            tag = self._tag_of_stage.get(event["Stage ID"])
            self._rows_read[tag] += metrics["Input Metrics"]["Records Read"]
            self._shuffled[tag].append(
                metrics["Shuffle Read Metrics"]["Total Records Read"]
            )

    def _catch_up(self) -> None:
        self._spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        with self._file.open("rb") as log:
            log.seek(self._position)
            while (line := log.readline()).endswith(b"\n"):
                self._position += len(line)
                self._note(json.loads(line))

    def steps(self, tag: str) -> list[str]:
        """Return the nodes of all final plans, including writes and streaming micro-batches."""
        self._catch_up()
        return [node for plan in self._plans[tag].values() for node in plan]

    def rows_read(self, tag: str) -> int:
        self._catch_up()
        return self._rows_read[tag]

    def rows_shuffled(self, tag: str) -> int:
        """Return the total number of shuffle records read across all tasks."""
        self._catch_up()
        return sum(self._shuffled[tag])

    def most_rows_in_a_task(self, tag: str) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        self._catch_up()
        return max(self._shuffled[tag])
