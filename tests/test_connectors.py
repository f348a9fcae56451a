"""Sinks and topics: idempotent upserts, publish-once, bulk clients."""

import os
import tempfile
from eventide.sources.topics import publish, publish_once, read_messages

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_folder_topic_publish_once(spark):
    settings = {"format": "folder", "path": os.path.join(tempfile.mkdtemp(), "topic")}
    reports = spark.createDataFrame([("r1",), ("r2",)], "value string")
    publish_once(reports, settings, spark)
    publish_once(reports, settings, spark)
    assert sorted(r.value for r in read_messages(spark, settings).collect()) == ["r1", "r2"]
    publish(spark.createDataFrame([("",), ("",)], "value string"), settings)
    assert read_messages(spark, settings).count() == 4


class RecordingHash:
    """Stands in for a key-value client; records bulk writes in a folder."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, mapping):
        with open(os.path.join(self.path, f"{os.getpid()}-{id(mapping)}.txt"), "a") as out:
            for k, v in mapping.items():
                out.write(f"{name}\t{k}\t{v}\n")


class RecordingIndex:
    """Stands in for a search client; keeps each document in a file named by its id."""

    def __init__(self, path):
        self.path = path

    def bulk(self, index, docs):
        for doc_id, doc in docs:
            with open(os.path.join(self.path, f"{index}-{doc_id}"), "w") as out:
                out.write(doc["data"])
