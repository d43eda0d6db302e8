"""Base class for streaming jobs, covering the output folder, checkpointing and the query lifecycle."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outskirts.filesystem import HadoopPath
from outskirts.plans.scratch import materialize, scratch_scope

# Use RocksDB so state that grows with key cardinality can live off-heap. Explicit session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.05


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in one folder.

    Each batch reads the preceding table versions and writes a version keyed by its batch ID, so replaying a batch
    after a failure is idempotent. Starting a job on an existing folder resumes it; the parameters must match
    those of the original run.
    """

    output_mode = "append"

    # Set to True if ``prepare`` uses Spark's state store. Each batch must then be fully evaluated exactly once.
    stateful = False

    def __init__(self, spark: SparkSession, folder: str, **parameters: Any) -> None:
        self.spark = spark
        self.folder = folder
        self._parameters = parameters

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    def hold(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Materialize the batch if the job is stateful, so ``update`` can safely scan it multiple times."""
        return materialize(batch, self.spark) if self.stateful else batch

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of the prepared stream into the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def is_complete(self) -> bool:
        """Return whether the job has received all the input it needs."""
        return False

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query in the background with the ``DataStreamWriter`` ``trigger`` (default: ``availableNow``)."""
        self._claim_folder()
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._process)
        )
        with _state_store_defaults(stream.sparkSession):
            return writer.start()

    def run(self, stream: DataFrame, **trigger: Any) -> DataFrame:
        """Run until the input ends or the job is complete, and return the result."""
        self._claim_folder()
        if not self.is_complete():
            query = self.start(stream, **trigger)
            try:
                while (
                    not query.awaitTermination(_POLL_SECONDS) and not self.is_complete()
                ):
                    pass
            finally:
                query.stop()
        return self.result()

    def concurrently(self, *steps: Callable[[], object]) -> None:
        """Run independent steps of a batch concurrently, inheriting the batch's job group and scratch scope."""
        wrap_target = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(steps)) as pool:
            for future in [
                pool.submit(copy_context().run, wrap_target(step)) for step in steps
            ]:
                future.result()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            staged_batch = self.hold(batch, batch_id)
            if not self.is_complete():
                self.update(staged_batch, batch_id)

    def _claim_folder(self) -> None:
        requested_json = json.dumps(
            {"job": type(self).__name__, **self._parameters},
            sort_keys=True,
            default=_fingerprint,
        )
        parameters_path = HadoopPath(self.spark, f"{self.folder}/parameters.json")
        if not parameters_path.exists():
            parameters_path.create(requested_json)
        elif json.loads(stored_json := parameters_path.read_text()) != json.loads(
            requested_json
        ):
            raise ValueError(
                f"{self.folder} was started with {stored_json} and cannot resume with {requested_json}"
            )


def _fingerprint(parameter: Any) -> str:
    """Return a stable string for a parameter that is not JSON-serializable, such as a DataFrame of stream lengths."""
    if isinstance(parameter, DataFrame):
        return f"table {parameter.agg(F.bit_xor(F.xxhash64(*parameter.columns))).first()[0]}"
    return repr(parameter)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the session config at startup, so they need not persist."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
