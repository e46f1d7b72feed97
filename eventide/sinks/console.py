"""Console sink: print rendered lines from the tasks that hold them."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(line, label: str = ""):
    """Prefix ``label> `` when a label is given."""
    return F.concat(F.lit(f"{label}> "), line) if label else line


def _print_partition(rows) -> None:
    out = sys.stdout
    for row in rows:
        out.write(row[0] + "\n")
    out.flush()


def print_lines(df: DataFrame, line: str = "line") -> None:
    """Print every line on the stdout of the task that holds it.

    Nothing is gathered on the driver; each task prints its own partition.
    """
    df.select(line).foreachPartition(_print_partition)


def print_stream(stream: DataFrame, checkpoint: str, line: str = "line", available_now: bool = False):
    """Print a stream's lines on the executors, micro-batch by micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        print_lines(batch, line)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
