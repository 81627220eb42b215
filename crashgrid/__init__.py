"""crashgrid: road-crash risk analytics on Spark.

Cleans and links police and insurer crash records, aggregates live weather and
traffic feeds in event-time windows, builds per-cell features, labels and models
crash hotspots, and keeps serving records current.  Everything is expressed as
DataFrame, Structured Streaming and Spark ML plans so the same code runs on a
laptop and on a large cluster.
"""

__all__ = ["session"]
