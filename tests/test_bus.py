"""Topic reader, writer and relay, with stand-ins for the connector."""

from datetime import datetime
from types import SimpleNamespace

from pyspark.sql.readwriter import DataFrameWriter

from eventide.plans import stream_jobs
from eventide.sinks.bus import publish_values
from eventide.sources.bus import read_topic
from tests.conftest import sf_dir

# Made-up records in the connector's own columns.
RECORDS = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
TIME = datetime(2024, 5, 1)


class Reader:
    """Records the settings of a reader and returns a fixed table."""

    def __init__(self, table):
        self.table, self.source, self.options = table, None, {}

    def format(self, source):
        self.source = source
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self.table


def test_topic_reader(spark):
    rows = [(b"k", "21 °C".encode(), "t", 0, 5, TIME, 0), (None, None, "t", 1, 6, TIME, 0)]
    reader = Reader(spark.createDataFrame(rows, RECORDS))
    records = read_topic(SimpleNamespace(readStream=reader), "bus:1", "t", "earliest", "group", {"maxOffsetsPerTrigger": "9"})
    assert [tuple(r) for r in records.collect()] == [("t", 0, 5, "k", "21 °C", TIME), ("t", 1, 6, None, None, TIME)]
    assert records.columns == ["topic", "partition", "offset", "key", "value", "timestamp"]
    assert reader.source == "kafka" and reader.options == {
        "kafka.bootstrap.servers": "bus:1",
        "subscribe": "t",
        "startingOffsets": "earliest",
        "kafka.group.id": "group",
        "maxOffsetsPerTrigger": "9",
    }


def catch_writes(monkeypatch):
    """Make tables that are saved to a topic land in a list, with their settings."""
    sent, options, option = [], {}, DataFrameWriter.option

    def note(writer, name, value):
        options[name] = value
        return option(writer, name, value)

    monkeypatch.setattr(DataFrameWriter, "option", note)
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer: sent.extend(map(tuple, writer._df.collect())))
    return sent, options


def test_topic_writer(spark, monkeypatch):
    sent, options = catch_writes(monkeypatch)
    rows = spark.createDataFrame([(1, "a"), (2, None), (None, "")], "id long, value string")
    publish_values(rows, "bus:1", "out", key="id")
    assert sorted(sent) == [("", None), ("a", "1")]
    assert options == {"kafka.bootstrap.servers": "bus:1", "topic": "out"}


def test_relay_publishes_what_it_keeps(spark, monkeypatch):
    sent, _ = catch_writes(monkeypatch)
    kept = stream_jobs.kafka_topic_relay(spark, sf_dir("sf0.001"), publish=lambda rows: publish_values(rows, "bus:1", "out"))
    values = sorted(r["value"] for r in kept.collect())
    assert values and sorted(v for v, in sent) == values
