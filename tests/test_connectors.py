import json

from clickflow.sinks.index import search_index_options, with_history_ids
from clickflow.sources.topics import live_topic_options, offset_ranges_json


def test_topic_options():
    opts = live_topic_options("broker:9092", "web_clicks", starting="earliest",
                              min_partitions=48, max_offsets_per_trigger=100000)
    assert opts["subscribe"] == "web_clicks"
    assert opts["startingOffsets"] == "earliest"
    assert opts["minPartitions"] == "48" and opts["maxOffsetsPerTrigger"] == "100000"
    assert "endingOffsets" not in opts


def test_offset_range_json_is_half_open():
    start, end = offset_ranges_json("web_clicks", [(0, 100, 180), (1, 220, 260)])
    assert json.loads(start) == {"web_clicks": {"0": 100, "1": 220}}
    assert json.loads(end) == {"web_clicks": {"0": 180, "1": 260}}


def test_index_options():
    assert "es.mapping.id" not in search_index_options("es", 9200, "clicks")
    opts = search_index_options("es", 9200, "user_profiles", id_column="email")
    assert opts["es.mapping.id"] == "email" and opts["es.resource"] == "user_profiles"
    # "upsert" and "update" would merge fields and keep old values where a row has nulls.
    assert opts["es.write.operation"] == "index"


def test_history_ids_are_stable_across_retries(spark):
    df = spark.createDataFrame([(1, 3), (None, 2)], "user_id int, total_clicks bigint")
    first = sorted(r.doc_id for r in with_history_ids(df, 7, "user_id").collect())
    again = sorted(r.doc_id for r in with_history_ids(df, 7, "user_id").collect())
    assert first == again == ["7:1", "7:null"]
