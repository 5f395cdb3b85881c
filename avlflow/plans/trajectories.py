"""Track-level plans: sequence-aware map matching and bus bunching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from avlflow.operators import alignment, route_learning, trajectories
from avlflow.plans.feed import clean_feed
from avlflow.plans.travel import clean_records
from avlflow.sources import tables

ON_ROUTE_DEG = 0.003


def map_match_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Each clean reading with the direction and vertex chosen consistently along its vehicle's track."""
    shapes = tables.load(spark, root, tables.SHAPES, spread=False)
    return trajectories.match_tracks(clean_feed(spark, root), shapes)


def bus_bunching_events(spark: SparkSession, root: str, max_gap_m: float = 200.0) -> DataFrame:
    """Events in which two buses of a line and direction run closer than ``max_gap_m`` along the route."""
    tracks = map_match_trajectories(spark, root).where(F.col("shape_distance") <= ON_ROUTE_DEG)
    return trajectories.bunching(tracks, max_gap_m)


def direction_flip_readings(spark: SparkSession, root: str) -> DataFrame:
    """Trip readings whose nearest vertex lies in the other direction than their trip, as on stretches that both share."""
    return alignment.direction_flips(clean_feed(spark, root), tables.load(spark, root, tables.SHAPES, spread=False))


def learn_route_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Each line's route vertices per direction, learned from the archived trips, for lines whose shape is missing or stale."""
    return route_learning.learn_routes(clean_records(tables.load(spark, root, tables.RECORDS)))
