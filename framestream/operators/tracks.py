"""Faces followed over time: boxes near in place and time, joined into tracks.

Two boxes belong together when they share half of their union within 2 seconds.
That bounds how far apart and how different in width they can be, so every box
is filed under one cell (time slot, width class, place) and looked up only under
the few cells where a partner can lie.  Tracks are the connected groups of these
links, so a face may cross the whole picture in small steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framestream.functions import times
from framestream.operators.components import connected_components
from framestream.sources.storage import materialize

BOX = ("x", "y", "w", "h")


def box_links(boxes: DataFrame, within_us: int) -> DataFrame:
    """(a, b) for every two boxes (id, camera_id, model, us, x, y, w, h) of a camera
    and model that share at least half of their union and are at most
    ``within_us`` microseconds apart.

    Such boxes share at least a third of their summed widths, so neither is more
    than twice as wide as the other and their left edges differ by at most half
    of the wider one."""
    slot = F.floor(F.col("us") / within_us)
    side = lambda k: F.pow(F.lit(2.0), k + 1)  # cells of a width class
    width_class = F.floor(F.log2("w")).cast("int")
    cell = lambda x, k: F.floor(x / side(k))
    filed = boxes.select(
        "camera_id", "model", slot.alias("slot"), width_class.alias("class"), cell(F.col("x"), width_class).alias("cell"),
        *[F.col(c).alias(f"b_{c}") for c in ("id", "us", *BOX)],
    )
    sought = boxes.withColumn("class", F.explode(F.array(*[width_class + i for i in (-1, 0, 1)])))
    sought = sought.withColumn("cell", F.explode(F.sequence(cell(F.col("x") - F.col("w"), F.col("class")), cell(F.col("x") + F.col("w") / 2, F.col("class")))))
    sought = sought.withColumn("slot", F.explode(F.array(slot, slot + 1)))  # a partner is no earlier
    shared = lambda at, size: F.greatest(
        F.lit(0), F.least(F.col(at) + F.col(size), F.col(f"b_{at}") + F.col(f"b_{size}")) - F.greatest(at, f"b_{at}")
    ).cast("bigint")
    area = F.col("w").cast("bigint") * F.col("h") + F.col("b_w").cast("bigint") * F.col("b_h")
    later = (F.col("us") < F.col("b_us")) | ((F.col("us") == F.col("b_us")) & (F.col("id") < F.col("b_id")))
    near = later & (F.col("b_us") - F.col("us") <= within_us) & (3 * shared("x", "w") * shared("y", "h") >= area)
    return sought.join(filed, ["camera_id", "model", "slot", "class", "cell"]).where(near).select(F.col("id").alias("a"), F.col("b_id").alias("b"))


def face_tracks(grouped_hits: DataFrame, within: str = "2 seconds") -> DataFrame:
    """One row per track: its first box (by time, hit, y, x, w, h), when it starts
    and ends, and in how many frames it is seen.

    ``grouped_hits`` has a row per scan, with its grouped ``boxes``.  Scans
    without a capture time and boxes with a side below 1 are left out; a box
    near no other is a track of its own."""
    seen = grouped_hits.where(F.col("event_time").isNotNull()).select("hit_id", "camera_id", "model", "frame_id", "event_time", F.inline("boxes"))
    boxes = materialize(
        seen.where((F.col("w") > 0) & (F.col("h") > 0)).withColumns({"id": F.monotonically_increasing_id(), "us": times.to_micros("event_time")})
    )
    groups = connected_components(box_links(boxes, times.parse_interval_us(within)))
    first = F.min(F.struct("event_time", "hit_id", "y", "x", "w", "h")).alias("first")
    tracks = (
        boxes.join(groups, "id", "left").withColumn("track", F.coalesce("component", "id")).groupBy("camera_id", "model", "track")
        .agg(first, F.max("event_time").alias("end_time"), F.count_distinct("frame_id", "event_time").alias("frames"))
    )
    return tracks.select(
        "camera_id", "model", "first.hit_id", *[f"first.{c}" for c in BOX], F.col("first.event_time").alias("start_time"), "end_time", "frames"
    )
