"""A store of values by key in a shared folder, written by the tasks themselves.

``df.write.format("key_values")`` opens one connection per partition and writes its rows to one
file of JSON lines.  The files become visible together when all tasks have succeeded; a failed
batch leaves nothing.  Options: ``path``, a folder that pyarrow's file systems reach (a local
mount, HDFS, S3), and ``batch``, the number of the batch.  Values of later batches replace
earlier ones; :func:`latest` reads them.  A batch that is written again changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from clickflow.streaming.batches import newest


@dataclass
class Written(WriterCommitMessage):
    name: str


class _Writer(DataSourceWriter):
    def __init__(self, path: str, batch: str):
        self.path, self.batch = path.rstrip("/"), batch

    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def write(self, iterator: Iterator[Row]) -> Written:
        store, root = self._store()
        name = f"part-{uuid.uuid4().hex}.json"
        store.create_dir(f"{root}/_staged")
        with store.open_output_stream(f"{root}/_staged/{name}") as out:
            for row in iterator:
                out.write(json.dumps(row.asDict(), ensure_ascii=False, default=str).encode() + b"\n")
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = self._store()
        final = f"{root}/batch_id={self.batch}"
        if store.get_file_info(final).type != fs.FileType.NotFound:   # written before a restart
            self.abort(messages)
            return
        whole = f"{root}/_staged/{uuid.uuid4().hex}"
        store.create_dir(whole)
        for message in filter(None, messages):
            store.move(f"{root}/_staged/{message.name}", f"{whole}/{message.name}")
        store.move(whole, final)

    def abort(self, messages: list[Written | None]) -> None:
        """Delete the files that the tasks of this write have made."""
        store, root = self._store()
        for message in filter(None, messages):
            store.delete_file(f"{root}/_staged/{message.name}")


class KeyValues(DataSource):
    @classmethod
    def name(cls) -> str:
        return "key_values"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return _Writer(self.options["path"], self.options["batch"])


def register(spark: SparkSession) -> None:
    spark.dataSource.register(KeyValues)


def put_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write ``rows`` to the store at ``path`` as batch ``batch_id``."""
    rows.write.format("key_values").option("batch", batch_id).mode("append").save(path)


def latest(spark: SparkSession, path: str, columns: str, keys: Sequence[str]) -> DataFrame:
    """The stored value of each key; ``columns`` declares keys and values."""
    return newest(spark.read.schema(f"{columns}, batch_id long").json(path), keys)


def replace_file(path: str, text: str) -> None:
    """Put a file with ``text`` in the place of the one at ``path`` in a single step."""
    store, target = fs.FileSystem.from_uri(path)
    folder, _, name = target.rpartition("/")
    store.create_dir(folder)
    made = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(made) as out:
        out.write(text.encode())
    store.move(made, target)
