"""Stream jobs that act on the passing of time, not only on a key's next row.

The clock of a micro-batch is that of all its rows.  So a window closes and a
silence is noticed although the sensor concerned sends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.leaderboard import leader_changes
from eventide.operators.parse import classify_season_lines
from eventide.operators.scan import Agg, running
from eventide.session import stage
from eventide.streaming.history import Memory, read_batches, run_batches, write_batch

SAME_READING = ["sensor_id", "event_s", "temperature"]


def run_silences(readings: DataFrame, out: str, checkpoint: str, limit_s: float = 30) -> None:
    """Report sensors that send nothing for more than ``limit_s``, and their return.

    Readings come in order of arrival.  ``last_seen`` is the arrival before the
    silence; ``at`` is when the limit was reached (``silent``) or the sensor
    came back (``back``).
    """
    limit = int(limit_s * 1_000_000)
    schema = "sensor_id string, arrived long, seq long, told boolean"

    def process(batch: DataFrame, memory: Memory) -> None:
        new = batch.select("sensor_id", F.unix_micros("arrived_at").alias("arrived"), "seq", F.lit(False).alias("told"))
        rows = memory.read("last", schema).withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
        before = [Agg("before", F.col("arrived"), "last", exclusive=True), Agg("told_before", F.col("told"), "last", exclusive=True)]
        gaps = running(rows, "sensor_id", ["arrived", "seq"], before).where(F.col("new") & (F.col("arrived") - F.col("before") > limit))
        last = rows.groupBy("sensor_id").agg(F.max(F.struct("arrived", "seq", "told")).alias("row")).select("sensor_id", "row.*")
        last = stage(last, "last")
        now = last.agg(F.max("arrived")).first()[0]
        is_silent = F.lit(now).cast("long") - F.col("arrived") > limit

        def alert(kind: str, seen: str, at) -> list:
            return ["sensor_id", F.lit(kind).alias("kind"), F.timestamp_micros(seen).alias("last_seen"), F.timestamp_micros(at).alias("at")]

        alerts = last.where(is_silent & ~F.col("told")).select(*alert("silent", "arrived", F.col("arrived") + limit))
        alerts = alerts.unionByName(gaps.where(~F.col("told_before")).select(*alert("silent", "before", F.col("before") + limit)))
        write_batch(alerts.unionByName(gaps.select(*alert("back", "before", F.col("arrived")))), out, memory)
        memory.write("last", last.withColumn("told", F.col("told") | is_silent))

    run_batches(readings, process, checkpoint)


def run_drop_copies(readings: DataFrame, out: str, checkpoint: str, limit_s: float = 600) -> None:
    """Part readings delivered again within ``limit_s`` from all others, under ``out/copies`` and ``out/kept``.

    A reading is remembered until the limit has passed since it last arrived, by
    the clock of all sensors.
    """
    limit = int(limit_s * 1_000_000)
    arrived = F.unix_micros("arrived_at")

    def process(batch: DataFrame, memory: Memory) -> None:
        recent = memory.read("recent", batch.select(*SAME_READING, "seq", "arrived_at").schema)
        rows = recent.withColumn("new", F.lit(False)).unionByName(batch.withColumn("new", F.lit(True)), allowMissingColumns=True)
        rows = running(rows, SAME_READING, "seq", [Agg("before", arrived, "last", exclusive=True)]).where("new")
        is_copy = F.coalesce(arrived - F.col("before") <= limit, F.lit(False))
        marked = stage(rows.select(*batch.columns, is_copy.alias("copy")), "copies")
        write_batch(marked.where("not copy").drop("copy"), f"{out}/kept", memory)
        write_batch(marked.where("copy").drop("copy"), f"{out}/copies", memory)
        known = recent.unionByName(batch.select(*recent.columns))
        now = known.agg(F.max(arrived)).first()[0]
        # Forgotten before they are grouped: only the readings within the limit are shuffled.
        since = F.timestamp_micros(F.lit(now).cast("long") - limit)
        latest = known.where(F.col("arrived_at") >= since).groupBy(*SAME_READING)
        memory.write("recent", latest.agg(F.max("seq").alias("seq"), F.max("arrived_at").alias("arrived_at")))

    run_batches(readings, process, checkpoint)


def run_leaders(lines: DataFrame, out: str, checkpoint: str, k: int = 3) -> None:
    """Log every change of the ``k`` players with the most recorded seasons; failing lines don't count."""

    def process(batch: DataFrame, memory: Memory) -> None:
        valid = classify_season_lines(batch).where("ok").select("line_id", "player", F.lit(1).cast("long").alias("weight"))
        # Earlier counts have no line, which sorts before every line.
        rows = memory.read("counts", "player string, weight long").unionByName(valid, allowMissingColumns=True)
        rows = stage(rows, "seasons")
        memory.write("counts", rows.groupBy("player").agg(F.sum("weight").alias("weight")))
        counted = stage(running(rows, "player", "line_id", [Agg("num", F.col("weight"), "sum")]).where("line_id is not null"), "counted")
        before = rows.where("line_id is null").orderBy(F.desc("weight"), "player").limit(k)
        start = [(r["player"], r["weight"]) for r in before.collect()]
        write_batch(leader_changes(counted, k, start), out, memory)

    run_batches(lines, process, checkpoint)


def read_saved_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The key and count of every group that a counting stream has saved in its checkpoint.

    Works on a stopped stream and changes nothing there.
    """
    return spark.read.format("statestore").load(checkpoint).select("key.*", F.col("value.count").alias("rows"))


def _first_reached(ends: DataFrame, marks: DataFrame) -> DataFrame:
    """For each ``end``, the first of the ``marks`` (``high``, ``seq``, ``arrived_at``) with ``high`` at least as large."""
    none = F.lit(None).cast("struct<seq:long,arrived_at:timestamp>").alias("mark")
    points = marks.select((-F.col("high")).alias("place"), F.lit(0).alias("asks"), F.struct("seq", "arrived_at").alias("mark"))
    points = points.unionByName(ends.select((-F.col("end")).alias("place"), F.lit(1).alias("asks"), none))
    found = running(points, [], ["place", "asks"], [Agg("first", F.col("mark"), "min")]).where("asks = 1 and first is not null")
    return found.select((-F.col("place")).alias("end"), F.col("first.seq").alias("closed_seq"), F.col("first.arrived_at").alias("closed_at"))


def run_window_completeness(
    readings: DataFrame, out: str, checkpoint: str, size_s: int = 15, delay_s: int = 0, lateness_s: int = 60
) -> DataFrame:
    """When each sensor's windows close, and how many readings come before, soon after and too late.

    The watermark trails the highest event time of all earlier readings by
    ``delay_s``.  A window closes with the first reading, of any sensor, that brings the
    watermark to its end; that is written under ``out/closed`` with the micro-batch
    in which it happens.
    """
    size, delay, lateness = size_s * 1000, delay_s * 1000, lateness_s * 1000
    window = ["sensor_id", "start"]
    kinds = ["on_time", "refire", "late"]

    def process(batch: DataFrame, memory: Memory) -> None:
        marks = memory.read("marks", "high long, seq long, arrived_at timestamp")
        carried = (memory.read("highest", "high long").first() or [None])[0]
        rows = batch.select("seq", "sensor_id", (F.col("event_s") * 1000).alias("t"), "arrived_at")
        rows = running(rows, [], "seq", [Agg("earlier", F.col("t"), "max", exclusive=True)])
        rows = stage(rows.withColumn("earlier", F.greatest("earlier", F.lit(carried).cast("long"))), "readings")

        start = F.col("t") - F.pmod("t", F.lit(size))
        last, mark = start + (size - 1), F.col("earlier") - delay
        kind = F.when(mark.isNull() | (mark < last), "on_time").when(mark < last + lateness, "refire").otherwise("late")
        counts = rows.select("sensor_id", start.alias("start"), kind.alias("kind")).groupBy(*window)
        counts = write_batch(counts.agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds]), f"{out}/counts", memory)

        # Only readings that bring the watermark to the end of some window matter later.
        ends_passed = lambda high: F.floor((high - delay + 1) / size)
        is_mark = F.col("earlier").isNull() | (ends_passed(F.col("t")) > ends_passed(F.col("earlier")))
        marks = stage(marks.unionByName(rows.where(is_mark).select(F.col("t").alias("high"), "seq", "arrived_at")), "marks")
        memory.write("marks", marks)
        memory.write("highest", rows.agg(F.max(F.greatest("t", "earlier")).alias("high")))

        live = memory.read("open", "sensor_id string, start long").unionByName(counts.select(*window)).distinct()
        live = stage(live.withColumn("end", F.col("start") + (size - 1 + delay)), "open")
        ended = live.join(_first_reached(live.select("end").distinct(), marks), "end", "left")
        ended = stage(ended, "ended")
        write_batch(ended.where("closed_seq is not null").drop("end"), f"{out}/closed", memory)
        memory.write("open", ended.where("closed_seq is null").select(*window))

    run_batches(readings, process, checkpoint)
    spark = readings.sparkSession
    both = read_batches(spark, f"{out}/counts").unionByName(read_batches(spark, f"{out}/closed"), allowMissingColumns=True)
    total = both.groupBy(*window).agg(*[F.sum(k).alias(k) for k in kinds], F.max("closed_seq").alias("closed_seq"), F.max("closed_at").alias("closed_at"))
    bounds = [F.timestamp_millis("start").alias("window_start"), F.timestamp_millis(F.col("start") + size).alias("window_end")]
    return total.select("sensor_id", *bounds, *kinds, "closed_seq", "closed_at")
