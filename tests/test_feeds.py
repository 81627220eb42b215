"""Published feed messages round-trip to the flattened readings they were made from."""

import json

from crashgrid.plans import feeds

WEATHER = ["name", "latitude", "longitude", "date", "weather", "weather_description", "temp", "visibility",
           "clouds", "rain", "snow"]
TRAFFIC = ["latitude", "longitude", "current_speed", "free_flow_speed", "current_travel_time",
           "free_flow_travel_time", "confidence", "road_closure", "date"]


def as_rows(records, fields):
    return sorted(json.dumps([r[f] for f in fields]) for r in records)


def test_weather_messages_round_trip(spark, odd_dir):
    readings = feeds.weather_reply_flatten(spark, odd_dir).collect()
    messages = feeds.weather_message_publish(spark, odd_dir).collect()
    values = [json.loads(m["value"]) for m in messages]
    assert all(set(v) == set(WEATHER) for v in values)
    assert as_rows(readings, WEATHER) == as_rows(values, WEATHER)
    for m, v in zip(messages, values):
        assert m["key"] == (v["name"] if v["name"] else "unknown")


def test_traffic_messages_round_trip(spark, odd_dir):
    readings = feeds.flow_reply_flatten(spark, odd_dir).collect()
    messages = feeds.traffic_message_publish(spark, odd_dir).collect()
    values = [json.loads(m["value"]) for m in messages]
    assert {m["key"] for m in messages} <= {"traffic"}
    assert as_rows(readings, TRAFFIC) == as_rows(values, TRAFFIC)
