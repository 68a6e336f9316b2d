"""Raw exports as a stream of arriving files.

A landing folder holds one Parquet file per source file (``archivo=<name>``
sub-folders), arriving in file order. ``read_arrivals`` streams it with the
null-token rule applied; ``run_to_end`` processes everything available in
micro-batches of at most ``files_per_batch`` files and stops, keeping its
offsets in ``checkpoint`` so a later run resumes after the last committed
file.

Every batch costs a commit of all state, whatever it brings. With
``files_per_batch=None`` a landing folder is therefore read in a fixed number of
batches, so that the work grows with the rows and not with the files times the
state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curato.sources.raw import apply_null_tokens


#: Batches that a whole landing folder is read in, and the files that each has at least.
BATCHES = 3
LEAST_FILES = 24
#: Keys are held for ever, so their state lives on the executors' disks; a commit uploads what changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # counting keys costs a lookup for each one written
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk; the session's own settings come back afterwards."""
    before = {k: spark.conf.get(k, None) for k in STATE_STORE}
    for k, v in STATE_STORE.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def read_arrivals(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the files of a landing folder, oldest first, null tokens applied."""
    if files_per_batch is None:
        files = len(spark.read.schema(schema).parquet(landing).inputFiles())
        files_per_batch = max(LEAST_FILES, -(-files // BATCHES))
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )
    return apply_null_tokens(stream.select(*schema.fieldNames()))


def run_to_end(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None) -> None:
    """Run ``process(batch, batch_id)`` over every available file, then stop."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
