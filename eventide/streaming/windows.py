"""Exact late-data windows on a stream: per-row watermark, allowed lateness,
late-row capture and an end-of-input flush.

Spark's own watermark moves once per micro-batch.  Here every micro-batch
is processed with :func:`foreachBatch` as a bounded table instead:

* the watermark of each row is the highest event time of all earlier rows:
  the carried maximum of earlier batches, then a split prefix scan inside
  the batch;
* rows are classified ``on_time`` / ``refire`` / ``late`` as in
  :mod:`eventide.operators.lateness`;
* open windows (those that can still take rows) live in a small state table:
  per (key, window) the coldest on-time row, the coldest row so far and
  whether the window has fired.  A window fires as soon as the watermark
  passes its end and is dropped once it passes its end plus the lateness,
  so the table holds only windows within the lateness horizon;
* state lies in two alternating versions and outputs under the batch id, so a
  replay after a failure starts from the same state and replaces its output.

Under the input assumption that batches arrive in seq order, the union of
all outputs plus the final flush equals
:func:`eventide.operators.lateness.coldest_window` on the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, LongType, StringType, StructField, StructType,
)

from eventide.operators.scan import DEFAULT_ROWS_PER_BUCKET, Agg, bucket_stats, numeric, plan_from_stats, running
from eventide.session import is_missing_path
from eventide.streaming.history import Memory, run_batches

CANDIDATE = StructType(
    [StructField("v", DoubleType()), StructField("o", LongType()), StructField("t", LongType())]
)
WINDOW_STATE = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("window_start_ms", LongType()),
        StructField("fired", BooleanType()),
        StructField("on_min", CANDIDATE),
        StructField("all_min", CANDIDATE),
    ]
)
MARK = StructType([StructField("max_event_ms", LongType())])
RESULT = (
    "kind string, sensor_id string, window_start timestamp, window_end timestamp, "
    "trigger_seq long, seq long, event_s long, temperature double"
)
OUTPUT_COLUMNS = ["kind", "sensor_id", "window_start", "window_end", "trigger_seq", "seq", "event_s", "temperature"]


def _rows(kind: str, size_ms: int, trigger, best: str) -> list:
    return [
        F.lit(kind).alias("kind"),
        "sensor_id",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + size_ms).alias("window_end"),
        trigger.cast("bigint").alias("trigger_seq"),
        F.col(f"{best}.o").alias("seq"),
        F.col(f"{best}.t").alias("event_s"),
        F.col(f"{best}.v").alias("temperature"),
    ]


def _fire(windows: DataFrame, size_ms: int) -> DataFrame:
    return windows.where(F.col("on_min").isNotNull()).select(*_rows("fire", size_ms, F.lit(None), "on_min"))


def coldest_window_batch(
    batch: DataFrame, memory: Memory, out: str, size_ms: int, delay_ms: int, lateness_ms: int
) -> None:
    """Process one micro-batch: outputs under ``out``, open windows and watermark in ``memory``."""
    carried = (memory.read("mark", MARK).first() or [None])[0]
    windows = memory.read("windows", WINDOW_STATE)

    rows = batch.select("seq", "sensor_id", "event_s", "temperature").withColumn("event_ms", F.col("event_s") * 1000)
    stats = rows.agg(*bucket_stats("seq"), F.max("event_ms").alias("__top")).first()
    plan = plan_from_stats(stats, DEFAULT_ROWS_PER_BUCKET)
    batch_max = stats["__top"]
    scanned = running(rows, [], "seq", [Agg("__before", F.col("event_ms"), "max", exclusive=True)], plan=plan)
    high = F.greatest(F.lit(carried).cast("bigint"), F.col("__before")) if carried is not None else F.col("__before")
    wm = high - F.lit(delay_ms)
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(size_ms))
    last = start + F.lit(size_ms - 1)
    cls = (
        F.when(wm.isNull() | (wm < last), F.lit("on_time"))
        .when(wm < last + F.lit(lateness_ms), F.lit("refire"))
        .otherwise(F.lit("late"))
    )
    v = numeric(F.col("temperature"))
    cand = F.when(v.isNotNull(), F.struct(v.alias("v"), F.col("seq").alias("o"), F.col("event_s").alias("t")))
    classified = scanned.select(
        "seq", "sensor_id", "event_s", "temperature", "event_ms",
        start.alias("window_start_ms"), cls.alias("class"), cand.alias("cand"),
    ).persist()
    try:
        late = classified.where(F.col("class") == "late").select(
            F.lit("late").alias("kind"), "sensor_id",
            F.timestamp_millis("window_start_ms").alias("window_start"),
            F.timestamp_millis(F.col("window_start_ms") + size_ms).alias("window_end"),
            F.col("seq").alias("trigger_seq"), "seq", "event_s", "temperature",
        )
        open_rows = classified.where(F.col("class") != "late")
        # The watermark never falls, so all on-time rows of a window precede its refire
        # rows: only the latter are sorted, after the coldest row of what came before.
        window = ["sensor_id", "window_start_ms"]
        # Windows of earlier batches come as two rows: their coldest on time, and their coldest.
        state = F.when(F.col("fired"), "fired").otherwise("waiting")
        combined = (
            open_rows.select(*window, "class", "cand")
            .unionByName(windows.select(*window, F.lit("on_time").alias("class"), F.col("on_min").alias("cand")))
            .unionByName(windows.select(*window, state.alias("class"), F.col("all_min").alias("cand")))
            .groupBy(*window)
            .agg(
                F.max(F.col("class") == "fired").alias("fired"),
                F.max(F.col("class") == "refire").alias("refires"),
                F.min(F.when(F.col("class") == "on_time", F.col("cand"))).alias("on_min"),
                F.min(F.when(F.col("class") != "refire", F.col("cand"))).alias("before"),
                F.min("cand").alias("all_min"),
            )
            .persist()
        )
        known = [x for x in (carried, batch_max) if x is not None]
        new_high = max(known) if known else None
        next_wm = F.lit(new_high - delay_ms if new_high is not None else None).cast("bigint")
        closes = next_wm.isNotNull() & (next_wm >= F.col("window_start_ms") + size_ms - 1)
        expired = next_wm.isNotNull() & (next_wm >= F.col("window_start_ms") + size_ms - 1 + lateness_ms)
        fired = (F.col("fired") | closes).alias("fired")
        # The state goes first: it reads the classified rows once, which stores them. The
        # outputs read them in several branches at a time, and each would classify them anew.
        memory.write("windows", combined.where(~expired).select(*window, fired, "on_min", "all_min"))
        memory.write("mark", memory.spark.createDataFrame([(new_high,)], MARK))

        refiring = open_rows.where(F.col("class") == "refire")
        merged = refiring.select(*window, "cand", "seq", F.lit(1).alias("__flag")).unionByName(
            combined.where("refires").select(
                *window, F.col("before").alias("cand"), F.lit(None).cast("bigint").alias("seq"), F.lit(0).alias("__flag")
            )
        )
        so_far = F.min("cand").over(Window.partitionBy(*window).orderBy("__flag", "seq"))
        refire = (
            merged.withColumn("m", so_far)
            .where((F.col("__flag") == 1) & F.col("m").isNotNull())
            .select(*_rows("refire", size_ms, F.col("seq"), "m"))
        )
        fire = _fire(combined.where(~F.col("fired") & closes), size_ms)

        results = late.unionByName(refire).unionByName(fire).select(*OUTPUT_COLUMNS)
        output = F.when(F.col("kind") == "late", "late_rows").otherwise("window_results")
        results.withColumn("output", output).write.mode("overwrite").partitionBy("output").parquet(
            f"{out}/batches/batch_id={memory.batch_id}"
        )
        combined.unpersist()
    finally:
        classified.unpersist()


def run_coldest_window_stream(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    size_s: int = 15,
    delay_s: int = 0,
    lateness_s: int = 60,
    flush: bool = True,
) -> None:
    """Run the late-data window job until the available input is processed.

    Per-batch outputs land under ``out/batches``, late rows and window
    results in separate folders (``output=late_rows``, ``output=window_results``).  With ``flush`` the
    windows still open at the end are written under ``out/flush`` (replaced
    on every run, so it always describes the current end of input);
    :func:`read_results` reads both.
    """
    size_ms, delay_ms, lateness_ms = size_s * 1000, delay_s * 1000, lateness_s * 1000

    def process(batch: DataFrame, memory: Memory) -> None:
        coldest_window_batch(batch, memory, out, size_ms, delay_ms, lateness_ms)

    memory = run_batches(stream, process, checkpoint)
    if flush:
        waiting = memory.read("windows", WINDOW_STATE).where(~F.col("fired"))
        _fire(waiting, size_ms).select(*OUTPUT_COLUMNS).write.mode("overwrite").parquet(f"{out}/flush")


def read_results(spark: SparkSession, out: str) -> DataFrame:
    """All window results and late rows written by :func:`run_coldest_window_stream`."""
    batches = spark.read.schema(RESULT).parquet(f"{out}/batches").select(*OUTPUT_COLUMNS)
    try:
        flushed = spark.read.schema(RESULT).parquet(f"{out}/flush").select(*OUTPUT_COLUMNS)
    except Exception as err:
        if is_missing_path(err):
            return batches
        raise
    return batches.unionByName(flushed)
