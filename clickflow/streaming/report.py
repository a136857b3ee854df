"""Progress of a running ingest: what each micro-batch held, told as soon as it is done."""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from clickflow.sources.kvstore import replace_file

REPORT = "first timestamp, received long, valid long, invalid long, repeated long"


class BatchReport(StreamingQueryListener):
    """Writes one small file per micro-batch of the ingest called ``name`` to ``path``.

    The counts are those that the stream observed while it ran, so reporting reads no data again.
    A batch that is repeated after a failure replaces its report.  Add the listener with
    ``spark.streams.addListener`` before the stream starts; ``ended`` is set once the reports of a
    stream that has stopped are complete.
    """

    def __init__(self, name: str, path: str):
        self.name, self.path, self.ended = name, path.rstrip("/"), threading.Event()
        self._run = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self._run = event.runId
            self.ended.clear()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        seen = progress.observedMetrics
        if progress.name != self.name or not {"received", "new"} <= seen.keys() or not seen["received"].rows:
            return
        received, new = seen["received"], seen["new"]
        row = {"first": received["first"].isoformat(), "received": received.rows, "valid": new.valid,
               "invalid": new.invalid, "repeated": received.rows - new.valid - new.invalid}
        replace_file(f"{self.path}/batch_id={progress.batchId}/report.json", json.dumps(row))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self.ended.set()


def batch_reports(spark: SparkSession, path: str) -> DataFrame:
    """The reports so far, one row per micro-batch."""
    return spark.read.schema(f"{REPORT}, batch_id long").json(path)
