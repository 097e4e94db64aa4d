"""What a stream has delivered, kept as one Parquet folder per micro-batch.

Each micro-batch is written to `<path>/epoch=<number>`. Structured Streaming repeats a
batch that did not finish with the same number and the same rows, and the repeat replaces the
folder whole, so a stop at any point loses and doubles nothing. A batch costs what it
holds: earlier folders are neither read nor rewritten. Readers reduce the rows of all folders,
which is why writers only store what can be reduced further (a greatest row, a sum).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphbridge.session import shared_root

EPOCH = "epoch"


class EpochLog:
    """Rows under `path`, in one folder for each micro-batch that brought them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Store what micro-batch `epoch` brought, in place of an unfinished attempt."""
        rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path}/{EPOCH}={epoch}")

    def exists(self) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def read(self, after: int | None = None) -> DataFrame:
        """All rows with the `epoch` that brought them; only later folders are opened when `after` is given."""
        rows = self.spark.read.parquet(self.path)
        return rows if after is None else rows.where(F.col(EPOCH) > after)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop; progress is saved at `checkpoint`."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def take_in(stream: DataFrame, log: EpochLog, reduce: Callable[[DataFrame], DataFrame], checkpoint: str) -> None:
    """Add what the stream has to offer to `log`, each micro-batch reduced by `reduce`.

    An empty first folder fixes the columns, so the log can be read before anything arrives.
    """
    shared_root(stream.sparkSession)
    if not log.exists():
        columns = stream.sparkSession.createDataFrame([], stream.schema)
        log.write(reduce(columns), -1)
    run_available(stream, lambda batch, epoch: log.write(reduce(batch), epoch), checkpoint)
