"""An append-only log of small JSON records, optimized for reading the latest one."""

import json
from typing import Any

from pyspark.sql import SparkSession

from desklens.sources import files


class Journal:
    """A single-writer log stored in a directory as ``0.json``, ``1.json`` and so on.

    Records are immutable and written atomically. The directory is never listed: the end of the log
    is found by exponential and binary search, and later calls probe from the last known position.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._known = 0
        self._latest = None

    def __len__(self) -> int:
        self._catch_up()
        return self._known

    def latest(self) -> Any:
        """Return the latest record, or ``None`` if the log is empty."""
        self._catch_up()
        return self._latest

    def append(self, record: Any) -> None:
        """Append a record to the log."""
        files.create_text_atomically(
            self._spark, self._file(len(self)), json.dumps(record)
        )

    def _catch_up(self) -> None:
        num_records, step = self._known, 1
        while files.exists(self._spark, self._file(num_records + step - 1)):
            num_records, step = num_records + step, 2 * step
        while step := step // 2:
            if files.exists(self._spark, self._file(num_records + step - 1)):
                num_records += step
        if num_records > self._known:
            self._latest = json.loads(
                files.read_text(self._spark, self._file(num_records - 1))
            )
            self._known = num_records

    def _file(self, index: int) -> str:
        return f"{self._path}/{index}.json"
