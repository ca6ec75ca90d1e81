"""Publishing ``(topic, key, value)`` message rows.

With ``bootstrap_servers`` the rows go to Kafka through Spark's Kafka sink, written by
the executors (at-least-once delivery). Without it they are written to ``path`` as a
Parquet folder of the same rows, the offline form used where no broker is reachable
and for tests. Either way no message passes through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

MESSAGE_COLUMNS = ["topic", "key", "value"]


@dataclass(frozen=True)
class TopicSink:
    """Where messages go: a Kafka cluster, or an offline folder."""

    path: str | None = None
    bootstrap_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not (self.path or self.bootstrap_servers):
            raise ValueError("a topic sink needs bootstrap_servers or an offline path")


def publish_records(messages: DataFrame, sink: TopicSink, mode: str = "append") -> None:
    """Writes message rows (``topic``, ``key``, ``value``) to the sink."""
    rows = messages.select(*MESSAGE_COLUMNS)
    if sink.bootstrap_servers:
        writer = rows.write.format("kafka").option("kafka.bootstrap.servers", sink.bootstrap_servers)
        writer.options(**sink.options).save()
    else:
        rows.write.mode(mode).options(**sink.options).parquet(sink.path)
