"""Stream jobs that answer every row with what came before it, without Python state.

Each micro-batch is a bounded table, so the batch operators work on it as they are,
hot keys split over tasks included.  What they need to know of earlier
batches is kept as a few *summary rows* per key: the operator run over summary
and new rows gives the new rows the same results as a run over the whole
history.  A sum, for instance, is one row that holds the total so far.

State lies under the job's checkpoint in two alternating versions, so it does not
grow with the number of batches, and a batch that is repeated after a failure
finds the version that it started from.  Outputs are written under the batch
id and replaced when the batch is repeated.  Batches must arrive in the order of the
order column.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import text
from eventide.operators.scan import Agg, numeric, running
from eventide.session import is_missing_path, numbered_names, stage
from eventide.streaming.sinks import run

RECORD = ("topic", "partition", "offset")


class Memory:
    """The state tables that one micro-batch reads and writes."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int):
        self.spark, self.path, self.batch_id = spark, path, batch_id

    def read(self, name: str, schema) -> DataFrame:
        """The table as the previous batch left it; empty at first."""
        folder = f"{self.path}/{(self.batch_id - 1) % 2}/{name}"
        try:
            if self.batch_id > 0:
                return self.spark.read.schema(schema).parquet(folder)
        except Exception as err:
            if not is_missing_path(err):
                raise
        return self.spark.createDataFrame([], schema)

    def write(self, name: str, table: DataFrame) -> None:
        table.write.mode("overwrite").parquet(f"{self.path}/{self.batch_id % 2}/{name}")


def run_batches(stream: DataFrame, process: Callable[[DataFrame, Memory], None], checkpoint: str) -> Memory:
    """Call ``process(rows, memory)`` for every micro-batch until the input is drained.

    Returns the memory as the last batch left it.
    """
    spark = stream.sparkSession
    state = f"{checkpoint}/memory"

    def step(batch: DataFrame, batch_id: int) -> None:
        memory = Memory(spark, state, batch_id)
        batch.persist()
        try:
            process(batch, memory)
        finally:
            batch.unpersist()

    writer = stream.writeStream.option("checkpointLocation", f"{checkpoint}/query").foreachBatch(step)
    run(writer.trigger(availableNow=True).start())
    return Memory(spark, state, max(numbered_names(spark, f"{checkpoint}/query/commits"), default=-1) + 1)


def write_batch(rows: DataFrame, out: str, memory: Memory) -> DataFrame:
    """Write one batch's rows under ``out`` and read them back."""
    path = f"{out}/batch_id={memory.batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return memory.spark.read.schema(rows.schema).parquet(path)


def read_batches(spark: SparkSession, out: str) -> DataFrame:
    """Everything that the batches wrote under ``out``."""
    return spark.read.parquet(out).drop("batch_id")


def advance(
    batch: DataFrame,
    memory: Memory,
    operate: Callable[[DataFrame], DataFrame],
    summarise: Callable[[DataFrame], DataFrame],
    order: str = "seq",
) -> DataFrame:
    """The operator's results for the rows of ``batch``; the summary rows then cover them too."""
    summary = memory.read("summary", batch.schema)
    last = summary.agg(F.max(order)).first()[0] if memory.batch_id else None
    rows = summary.unionByName(batch)
    memory.write("summary", summarise(rows).select(*batch.columns))
    results = operate(rows)
    return results if last is None else results.where(F.col(order) > F.lit(last))


def run_running(
    stream: DataFrame,
    operate: Callable[[DataFrame], DataFrame],
    summarise: Callable[[DataFrame], DataFrame],
    out: str,
    checkpoint: str,
    order: str = "seq",
) -> None:
    """Run a per-row keyed operator over the stream; ``summarise`` gives its summary rows."""

    def process(batch: DataFrame, memory: Memory) -> None:
        write_batch(advance(batch, memory, operate, summarise, order), out, memory)

    run_batches(stream, process, checkpoint)


def keep_total(key: str, *values: str) -> Callable[[DataFrame], DataFrame]:
    """One row per key whose ``values`` are the key's sums so far."""

    def summarise(rows: DataFrame) -> DataFrame:
        number = lambda c: numeric(F.col(c)) if dict(rows.dtypes)[c] == "double" else F.col(c)
        totals = [F.sum(number(c)).alias(c) for c in values]
        others = [F.max(c).alias(c) for c in rows.columns if c != key and c not in values]
        return rows.groupBy(key).agg(*totals, *others)

    return summarise


def keep_highest(key: str, value: str, order: str = "seq") -> Callable[[DataFrame], DataFrame]:
    """Each key's row that first reached its highest number."""

    def summarise(rows: DataFrame) -> DataFrame:
        best = F.max_by(F.struct(*rows.columns), F.struct(F.col(value), -F.col(order)))
        return rows.where(numeric(F.col(value)).isNotNull()).groupBy(key).agg(best.alias("row")).select("row.*")

    return summarise


def keep_last(key: str, order: str = "seq") -> Callable[[DataFrame], DataFrame]:
    """Each key's last row."""

    def summarise(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), order).alias("row")).select("row.*")

    return summarise


def keep_tail(key: str, size: int, slide: int, order: str = "seq") -> Callable[[DataFrame], DataFrame]:
    """Each key's last rows: at least ``size``, and as many as keep every ``slide``-th row in step."""

    def summarise(rows: DataFrame) -> DataFrame:
        most = size + slide
        part = F.pmod(F.xxhash64(order), F.lit(64))
        latest = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(order)))
        few = rows.withColumn("part", part).withColumn("back", latest(key, "part")).where(F.col("back") <= most)
        few = few.withColumn("back", latest(key))
        counts = rows.groupBy(F.col(key).alias("of")).agg(F.count("*").alias("n"))
        kept = F.when(F.col("n") < most, F.col("n")).otherwise(size + F.pmod(F.col("n") - size, F.lit(slide)))
        return few.join(counts, F.col(key).eqNullSafe(F.col("of"))).where(F.col("back") <= kept).select(*rows.columns)

    return summarise


def fresh_records(batch: DataFrame, memory: Memory) -> DataFrame:
    """Bus records not delivered before.

    Offsets rise within a partition, so a record is a copy when its offset is
    not above the highest one of earlier batches, however late the partition
    runs.  Copies within the batch are dropped by offset.
    """
    seen = memory.read("offsets", "topic string, partition int, high long")
    top = batch.groupBy("topic", "partition").agg(F.max("offset").alias("high"))
    memory.write("offsets", seen.unionByName(top).groupBy("topic", "partition").agg(F.max("high").alias("high")))
    new = batch.dropDuplicates(list(RECORD)).join(seen, ["topic", "partition"], "left")
    return new.where(F.col("high").isNull() | (F.col("offset") > F.col("high"))).select(*batch.columns)


def count_words(lines: DataFrame, ids: Sequence[str], memory: Memory) -> DataFrame:
    """Every word occurrence in ``lines`` with the word's count so far, in the order of ``ids``."""
    new = text.tokenize(lines, list(ids)).withColumnRenamed("one", "weight").withColumn("weight", F.col("weight").cast("long"))
    # Earlier counts have no position, which sorts before every position.
    rows = memory.read("words", "word string, weight long").unionByName(new, allowMissingColumns=True)
    rows = stage(rows, "words")
    memory.write("words", rows.groupBy("word").agg(F.sum("weight").alias("weight")))
    counted = running(rows, "word", [*ids, "pos"], [Agg("count", F.col("weight"), "sum")])
    return counted.where("pos is not null").select(*ids, "pos", "word", "count")


def merge_sessions(spans: DataFrame, gap_s: int) -> DataFrame:
    """Join a sensor's spans (``start``, ``last``, ``count``) that lie at most ``gap_s`` apart."""
    spans = spans.groupBy("sensor_id", "start").agg(F.max("last").alias("last"), F.sum("count").alias("count"))
    reach = running(spans, "sensor_id", "start", [Agg("before", F.col("last"), "max", exclusive=True)])
    opens = F.col("before").isNull() | (F.col("start") - F.col("before") > gap_s)
    marked = stage(reach.withColumn("opening", F.when(opens, F.col("start"))), "spans")
    named = running(marked, "sensor_id", "start", [Agg("session", F.col("opening"), "max")])
    return named.groupBy("sensor_id", F.col("session").alias("start")).agg(
        F.max("last").alias("last"), F.sum("count").alias("count")
    )


def coldest_rows(rows: DataFrame) -> DataFrame:
    """The coldest row of each sensor and window start; the earlier one of equals."""
    coldest = F.min_by(F.struct("seq", "event_s", "temperature"), F.struct("temperature", "seq"))
    return rows.groupBy("sensor_id", "start").agg(F.max("last").alias("last"), coldest.alias("row")).select(
        "sensor_id", "start", "last", "row.*"
    )


def run_windows(
    stream: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    out: str,
    checkpoint: str,
    gap_s: int = 0,
    lateness_s: int = 172_800,
) -> DataFrame:
    """Windows of a stream that late rows still correct.

    ``prepare`` makes each row a window of its own with ``start`` and ``last``
    in seconds; ``merge`` unites windows.  A window is final, and leaves the
    state, when the highest event time is more than ``lateness_s`` past it.
    Rows later than that go to ``out/late``.  Returns the final windows and, as
    they stand at the end of the input, the open ones.
    """
    spark = stream.sparkSession
    shape = merge(prepare(spark.createDataFrame([], stream.schema))).schema

    def process(batch: DataFrame, memory: Memory) -> None:
        before = (memory.read("mark", "high long").first() or [None])[0]
        now = batch.agg(F.max("event_s")).first()[0]
        high = max([x for x in (before, now) if x is not None], default=None)
        is_late = F.lit(False) if before is None else F.col("event_s") < before - lateness_s
        write_batch(batch.where(is_late), f"{out}/late", memory)
        known = memory.read("windows", shape)
        merged = stage(merge(known.unionByName(prepare(batch.where(~is_late)).select(*known.columns))), "windows")
        final = F.lit(False) if high is None else F.col("last") + gap_s < high - lateness_s
        write_batch(merged.where(final), f"{out}/windows", memory)
        memory.write("windows", merged.where(~final))
        memory.write("mark", spark.createDataFrame([(high,)], "high long"))

    memory = run_batches(stream, process, checkpoint)
    return read_batches(spark, f"{out}/windows").unionByName(memory.read("windows", shape))
