from __future__ import annotations

import json
import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import (
    ARRIVAL_TIME,
    make_input_writer,
    assert_rows_equal,
    delivered,
    frame,
)
from weirhouse.plans.transport.messaging import run_line_publishing, run_topic_consumer
from weirhouse.plans.transport.records import run_shard_counts
from weirhouse.plans.transport.transactions import (
    filter_committed_records,
    consume_topic_log,
)
from weirhouse.sources.feeds import SENSOR_LINES, TOPIC_LOG, TOPIC_POSITIONS
from weirhouse.sources.topics import (
    KafkaTopic,
    Subscription,
    to_upsert_records,
    open_topic,
    with_arrival_seq,
)

LINES = ["s1,1,1", "s2,2,2", "é", "s1,4,4"]


@pytest.fixture
def publish_next(spark, tmp_path):
    """Return a function that publishes the next two lines and returns the topic address."""
    rows = [(seq, ARRIVAL_TIME, line) for seq, line in enumerate(LINES)]
    writer = make_input_writer(SENSOR_LINES, rows, tmp_path, files=2)

    def publish() -> str:
        writer.deliver()
        run_line_publishing(
            spark, writer.path, f"{tmp_path}/topic", f"{tmp_path}/producer"
        )
        return f"{tmp_path}/topic"

    return publish


def test_consumer_resumes_from_committed_offset(spark, tmp_path, publish_next):
    topic = publish_next()
    output = f"{tmp_path}/consumer"
    with pytest.raises(ValueError, match="no committed position"):
        run_topic_consumer(spark, topic, output, start="committed")
    run_topic_consumer(spark, topic, output, start="earliest")
    assert_rows_equal(
        run_topic_consumer(spark, publish_next(), output, start="committed").drop(
            "arrived_at"
        ),
        [(0, 0, "s1", "s1,1,12"), (1, 1, "s2", "s2,2,22"), (2, 1, "é", "é2")]
        + [(3, 0, "s1", "s1,4,42")],
    )


def test_consumer_starting_at_latest_reads_only_new_records(
    spark, tmp_path, publish_next
):
    output = f"{tmp_path}/consumer"
    assert_rows_equal(
        run_topic_consumer(spark, publish_next(), output, start="latest"), []
    )
    consumed_df = run_topic_consumer(spark, publish_next(), output, start="latest")
    assert_rows_equal(consumed_df.select("seq"), [(2,), (3,)])


@pytest.mark.parametrize(
    ("committed_only", "offsets"), [(True, [0, 1]), (False, [0, 0, 1])]
)
def test_uncommitted_records_are_read_only_when_requested(
    spark, tmp_path, publish_next, committed_only, offsets
):
    topic = publish_next()
    committed_file = next(tmp_path.glob("topic/partition=0/part-*"))
    shutil.copy(
        committed_file, committed_file.with_name("part-of-a-failed-task.parquet")
    )
    consumed_df = run_topic_consumer(
        spark, topic, f"{tmp_path}/consumer", committed_only=committed_only
    )
    assert_rows_equal(consumed_df.select("seq"), zip(offsets))


def test_consumer_output_feeds_downstream_jobs(spark, tmp_path, publish_next):
    for _ in range(2):
        run_topic_consumer(spark, publish_next(), f"{tmp_path}/feed")
        counts_df = run_shard_counts(spark, f"{tmp_path}/feed", f"{tmp_path}/numbered")
    assert_rows_equal(counts_df, [(0, 0, 1), (1, 1, 1), (2, 1, 2), (3, 0, 2)])


def test_replays_selected_partitions_from_given_offsets(spark, publish_next):
    publish_next()
    assert_rows_equal(
        open_topic(publish_next()).read(spark, {1: 2, 7: 0}).select("offset"), [(2,)]
    )


def test_serializes_upserts_as_json_and_deletes_as_tombstones(spark):
    df = frame(spark, "seq bigint, id string, n int", [(1, "a", None), (2, "a", 5)])
    records_df = to_upsert_records(
        df, ["id"], ["id", "n"], F.col("seq") == 2, partitions=4
    )
    expected = [(b'{"id":"a"}', b'{"id":"a","n":null}', 1), (b'{"id":"a"}', None, 2)]
    assert_rows_equal(records_df.drop("partition"), expected)
    assert records_df.select("partition").distinct().count() == 1


def test_kafka_url_maps_to_connector_options():
    # These are placeholder hostnames.
    topic = open_topic("kafka://a.invalid:9092,b.invalid:9092/clicks")
    assert topic == KafkaTopic("a.invalid:9092,b.invalid:9092", "clicks")
    assert topic.consumer_options(
        Subscription("anywhere", "latest", committed_only=False)
    ) == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "kafka.isolation.level": "read_uncommitted",
        "subscribe": "clicks",
        "startingOffsets": "latest",
    }
    replay_options = topic.replay_options({0: 2, 3: 0})
    assert json.loads(replay_options["assign"]) == {"clicks": [0, 3]}
    assert json.loads(replay_options["startingOffsets"]) == {"clicks": {"0": 2, "3": 0}}


def test_kafka_output_is_ordered_and_has_source_offset_header(spark):
    schema = "key binary, value binary, partition int, offset bigint"
    records_df = frame(spark, schema, [(b"k", None, 0, 12), (b"k", b"v", 0, 3)])
    outgoing_rows = KafkaTopic("a.invalid:9092", "carts").outgoing(records_df).collect()
    assert [(row.topic, row.value, row.headers) for row in outgoing_rows] == [
        ("carts", b"v", [("source_offset", b"3")]),
        ("carts", None, [("source_offset", b"12")]),
    ]


def test_unordered_kafka_output_avoids_shuffle(spark):
    records_df = frame(
        spark, "key binary, value binary, partition int, offset bigint", []
    )
    outgoing_df = KafkaTopic("a.invalid:9092", "lines").outgoing(
        records_df, in_order=False
    )
    assert "Repartition" not in outgoing_df._jdf.queryExecution().analyzed().toString()


def test_arrival_seq_follows_timestamp_and_preserves_partition_order(spark):
    rows = [(0, 900, 1), (1, 5, 2), (0, 901, 4), (0, 902, 0), (1, 6, 3)]
    records_df = frame(spark, "partition int, offset bigint, timestamp bigint", rows)
    first_batch, second_batch = (
        with_arrival_seq(records_df, n).orderBy("seq").collect() for n in (0, 1)
    )
    assert [row.offset for row in first_batch] == [900, 5, 6, 901, 902]
    assert first_batch[-1].seq < second_batch[0].seq


def test_read_committed_skips_aborted_records_and_stops_at_open_transaction(spark):
    log = [("record", 1), ("record", 2), ("record", None), ("abort", 1), ("record", 3)]
    log += [("record", 2), ("commit", 2), ("record", None)]
    rows = [(0, offset, *entry) for offset, entry in enumerate(log)] + [
        (1, 9, "record", None)
    ]
    log_df = frame(
        spark, "shard int, shard_offset bigint, kind string, txn_id bigint", rows
    )
    committed_df = filter_committed_records(log_df).select("shard", "shard_offset")
    assert_rows_equal(committed_df, [(0, 1), (0, 2), (1, 9)])


@pytest.mark.parametrize(
    "start, committed, unchecked",
    [
        ("earliest", [0, 1, 3], [0, 1, 3, 4, 7]),
        ("latest", [1, 3], [4, 7]),
        ("committed", [3], [3, 4, 7]),
    ],
)
def test_log_consumer_respects_start_offset_and_isolation_level(
    spark, tmp_path, start, committed, unchecked
):
    entries = {
        0: ("record", None),
        1: ("record", 1),
        3: ("record", None),
        4: ("record", 2),
    }
    entries |= {5: ("commit", 1), 6: ("abort", 2), 7: ("record", 3)}
    rows = [
        (offset, ARRIVAL_TIME, 0, offset, *entry, None, None)
        for offset, entry in entries.items()
    ]
    log_path = delivered(TOPIC_LOG, rows, tmp_path)
    positions_path = delivered(
        TOPIC_POSITIONS, [(0, ARRIVAL_TIME, "readers", 0, 2)], tmp_path
    )
    for committed_only, offsets in ((True, committed), (False, unchecked)):
        consumed_df = consume_topic_log(
            spark, log_path, positions_path, "readers", start, committed_only, 3
        )
        assert_rows_equal(consumed_df.select("shard_offset"), zip(offsets))
