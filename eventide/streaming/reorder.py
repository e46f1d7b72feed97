"""Records of a partitioned message-bus topic in one order, however far partitions lag.

A record's time is the highest timestamp of its partition up to its own offset,
so within a partition the order by time is the order by offset.  A record may go
on once every partition has passed its time: nothing that is still to come can
belong before it.  Until then it waits in a buffer with the job's checkpoint.
So the order, and everything worked out from it, doesn't depend on how
the records were cut into micro-batches.
"""

from __future__ import annotations

from typing import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Agg, running
from eventide.session import stage
from eventide.streaming.history import Memory, fresh_records, run_batches

ORDER = ("time", "partition", "offset")


def run_in_order(
    records: DataFrame,
    process: Callable[[DataFrame, Memory], None],
    checkpoint: str,
    partitions: Iterable[int] = (),
    idle_batches: int | None = None,
    ended: bool = True,
) -> None:
    """Call ``process(rows, memory)`` with ever later records of one topic, each record once.

    ``rows`` has the records' columns, their ``time`` in microseconds and ``n``,
    their place in the whole topic from 1.  ``partitions`` are those to wait
    for before anything is released; further ones count from their first record.

    A partition that sends nothing holds back all others.  With
    ``idle_batches``, it stops doing so after that many micro-batches without a
    record; what it sends later comes after records that have gone on.

    ``ended`` says that the topic has no more records once the available ones
    are read: those still waiting then go on, too.  If more arrive after all,
    a later run takes these last rows back and puts them where they belong.
    """
    spark = records.sparkSession
    expected = set(partitions)
    shape = records.withColumn("time", F.lit(0).cast("long")).schema

    def step(batch: DataFrame, memory: Memory, everything: bool = False) -> None:
        marks = memory.read("marks", "partition int, time long, seen long")
        tops = {r["partition"]: (r["time"], r["seen"]) for r in marks.collect()}
        fresh = fresh_records(batch, memory).withColumn("time", F.unix_micros("timestamp"))
        # The highest time so far goes before the partition's new records.
        before = marks.select("partition", "time", F.lit(-1).cast("long").alias("offset"))
        timed = running(
            fresh.withColumnRenamed("time", "own").unionByName(before.withColumnRenamed("time", "own"), allowMissingColumns=True),
            "partition", "offset", [Agg("time", F.col("own"), "max")],
        )
        new = timed.where("offset >= 0").select(*shape.names, F.lit(True).alias("new"))
        rows = memory.read("waiting", shape).withColumn("new", F.lit(False)).unionByName(new)
        rows = stage(rows, "waiting")
        for r in rows.where("new").groupBy("partition").agg(F.max("time").alias("time")).collect():
            tops[r["partition"]] = (r["time"], memory.batch_id)
        memory.write("marks", spark.createDataFrame([(p, *t) for p, t in tops.items()], "partition int, time long, seen long"))

        holding = [t for t, seen in tops.values() if idle_batches is None or memory.batch_id - seen < idle_batches]
        missing = expected - tops.keys() and (idle_batches is None or memory.batch_id < idle_batches)
        passed = F.lit(everything)
        if not everything and not missing:
            passed = F.col("time") < min(holding) if holding else F.lit(True)
        memory.write("waiting", rows.where(~passed).drop("new"))
        done = (memory.read("released", "n long").first() or [0])[0]
        ready = running(rows.where(passed).drop("new"), [], list(ORDER), [Agg("n", F.lit(1).cast("long"), "sum")])
        ready = stage(ready.withColumn("n", F.col("n") + F.lit(done)), "ordered")
        memory.write("released", ready.agg((F.count("*") + F.lit(done)).alias("n")))
        process(ready, memory)

    memory = run_batches(records, step, checkpoint)
    if ended:
        # Runs as the next micro-batch would, which replaces its state and its output.
        step(spark.createDataFrame([], records.schema), memory, everything=True)
