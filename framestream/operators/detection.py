"""Face detection: cascade scoring, candidate grouping, flags and reports.

``detect_faces`` scores every frame with a supplied rectangle-feature cascade
and groups the candidate windows into boxes, all in one Arrow UDF per batch
of frames; the cascade is a small model, shipped once with the UDF.
``group_detections`` applies the same grouping to any detector's candidate
lists.  Joins between frames and detector output use the full frame identity
(camera, frame id, capture time) as key, which is fine-grained, so no camera
becomes a hot key.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import framestream
from framestream import schemas as S
from framestream.functions import detect, pixels, times
from framestream.session import in_small_batches

cloudpickle.register_pickle_by_value(framestream)

_BOX_ARROW = pa.list_(pa.struct([("x", pa.int32()), ("y", pa.int32()), ("w", pa.int32()), ("h", pa.int32())]))


def _boxes_array(rows) -> pa.Array:
    return pa.array(
        [None if r is None else [{"x": b[0], "y": b[1], "w": b[2], "h": b[3]} for b in r] for r in rows],
        type=_BOX_ARROW,
    )


def _group_udf(min_neighbors: int, eps: float):
    @F.arrow_udf(S.BOXES_TYPE)
    def group(cands: pa.Array) -> pa.Array:
        out = []
        for lst in cands.to_pylist():
            if lst is None:
                out.append(None)
                continue
            usable = [(c["x"], c["y"], c["w"], c["h"]) for c in lst if c is not None and None not in c.values()]
            boxes, _ = detect.group_candidates(usable, min_neighbors, eps)
            out.append(boxes)
        return _boxes_array(out)

    return group


def group_detections(df: DataFrame, candidates: str = "candidates", min_neighbors: int = 5, eps: float = 0.2) -> DataFrame:
    """Add ``boxes``: the frame's candidate windows merged into boxes (null
    when ``candidates`` is null, empty when no cluster is strong enough)."""
    return in_small_batches(df).withColumn("boxes", _group_udf(int(min_neighbors), float(eps))(candidates))


def load_cascade(nodes: DataFrame, model: str) -> detect.Cascade:
    """Read one cascade model from a table of nodes.

    A cascade is a fixed, small model (tens of nodes), not data that grows
    with the frames, so it is read once on the driver and shipped with the
    UDF, like a model file.
    """
    rows = [r.asDict(recursive=True) for r in nodes.where(F.col("model") == model).collect()]
    if not rows:
        raise ValueError(f"no cascade named {model!r}")
    return detect.Cascade.from_nodes(rows)


def _detect_udf(cascade: detect.Cascade, scale_factor: float, min_neighbors: int, min_size, eps: float):
    @F.arrow_udf(S.BOXES_TYPE)
    def find(payload: pa.Array, height: pa.Array, width: pa.Array) -> pa.Array:
        out = []
        bufs, hs, ws = payload.to_pylist(), height.to_pylist(), width.to_pylist()
        for buf, h, w in zip(bufs, hs, ws):
            if buf is None or h is None or w is None or h < 1 or w < 1 or len(buf) != h * w * 3:
                out.append(None)
                continue
            gray = pixels.to_gray(pixels.as_image(buf, h, w))
            cands = cascade.candidates(gray, scale_factor, min_size)
            boxes, _ = detect.group_candidates(cands, min_neighbors, eps)
            out.append(boxes)
        return _boxes_array(out)

    # Marked nondeterministic so a filter on its result does not make Spark
    # evaluate the detector a second time.
    return find.asNondeterministic()


def detect_faces(
    frames: DataFrame,
    cascade: detect.Cascade,
    scale_factor: float = 1.3,
    min_neighbors: int = 5,
    min_size: tuple[int, int] = (30, 30),
    eps: float = 0.2,
) -> DataFrame:
    """Add ``boxes``: grouped detections of ``cascade`` on each frame's gray
    image, scanning windows from ``min_size`` up in steps of ``scale_factor``.

    Apply camera and time filters before this step: the detector is marked
    nondeterministic, which stops Catalyst from moving filters across it.
    """
    udf = _detect_udf(cascade, float(scale_factor), int(min_neighbors), tuple(min_size), float(eps))
    return in_small_batches(frames).withColumn("boxes", udf("payload", "height", "width"))


def sorted_boxes(boxes) -> object:
    """Distinct boxes in order of (y, x, w, h)."""
    fields = lambda b, names: F.struct(*[b[n].alias(n) for n in names])
    ordered = F.array_sort(F.array_distinct(F.transform(boxes, lambda b: fields(b, "yxwh"))))
    return F.transform(ordered, lambda b: fields(b, "xywh"))


def detect_with_each(
    frames: DataFrame, cascades: dict[str, detect.Cascade], scale_factor: float = 1.3, min_neighbors: int = 5,
    min_size: tuple[int, int] = (30, 30), eps: float = 0.2,
) -> DataFrame:
    """Every frame once per cascade, with ``model`` and the ``boxes`` it finds.
    All cascades scan the same gray image and share its integral images."""

    @F.arrow_udf(f"array<{S.BOXES_TYPE.simpleString()}>")
    def find(payload: pa.Array, height: pa.Array, width: pa.Array) -> pa.Array:
        out = []
        for buf, h, w in zip(payload, height.to_pylist(), width.to_pylist()):
            gray = pixels.to_gray(pixels.as_image(buf.as_py(), h, w))
            sums = detect.integral_images(gray)
            found = (detect.group_candidates(c.candidates(gray, scale_factor, min_size, sums=sums), min_neighbors, eps)[0] for c in cascades.values())
            out.append([[dict(zip("xywh", box)) for box in boxes] for boxes in found])
        return pa.array(out, pa.list_(_BOX_ARROW))

    models = F.array(*map(F.lit, cascades))
    found = in_small_batches(frames).withColumn("_found", find.asNondeterministic()("payload", "height", "width"))
    return found.select(*frames.columns, F.explode(F.arrays_zip(models.alias("model"), F.col("_found").alias("boxes"))).alias("_f")).select(
        *frames.columns, F.col("_f.model").alias("model"), F.col("_f.boxes").alias("boxes")
    )


def match_boxes(frames: DataFrame, labels: str = "faces", boxes: str = "boxes") -> DataFrame:
    """Add ``hits``, ``missed`` and ``false_boxes``: labels that some box matches,
    the others, and boxes that match no label.  A label and a box match when they
    share at least half of their union."""

    def match(a, b):
        shared = lambda at, size: F.greatest(F.lit(0), F.least(a[at] + a[size], b[at] + b[size]) - F.greatest(a[at], b[at])).cast("bigint")
        both = shared("x", "w") * shared("y", "h")
        return 3 * both >= a["w"].cast("bigint") * a["h"] + b["w"].cast("bigint") * b["h"]

    hits = F.size(F.filter(labels, lambda a: F.exists(boxes, lambda b: match(a, b)))).cast("bigint")
    false = F.size(F.filter(boxes, lambda b: ~F.exists(labels, lambda a: match(a, b)))).cast("bigint")
    return frames.withColumn("hits", hits).withColumn("missed", F.size(labels) - F.col("hits")).withColumn("false_boxes", false)


def distinct_hits(hits: DataFrame) -> DataFrame:
    """One row per hit_id (re-sent rows are whole copies)."""
    return hits.dropDuplicates(["hit_id"])


def boxes_per_identity(grouped_hits: DataFrame) -> DataFrame:
    """Per frame identity: whether any hit row has a box, and all boxes.

    Hits without a capture time match no frame and are left out."""
    return (
        grouped_hits.where(F.col("event_time").isNotNull())
        .groupBy(*S.FRAME_IDENTITY)
        .agg(
            F.max(F.coalesce(F.size("boxes") > 0, F.lit(False))).alias("has_box"),
            F.flatten(F.collect_list(F.coalesce(F.col("boxes"), F.array().cast(S.BOXES_TYPE)))).alias("boxes"),
        )
    )


def flag_from_hits(frames: DataFrame, per_identity: DataFrame) -> DataFrame:
    """Join detector results to frames and set the sticky face flag."""
    df = frames.join(per_identity.select(*S.FRAME_IDENTITY, "has_box"), list(S.FRAME_IDENTITY), "left")
    df = df.withColumn("has_box", F.coalesce(F.col("has_box"), F.lit(False))).withColumn("face_in", F.col("face"))
    return df.withColumn("face", F.when(F.col("has_box"), F.lit(1)).otherwise(F.col("face_in")).cast("int"))


def detector_hits_summary(grouped_hits: DataFrame) -> DataFrame:
    """Per detector model: scans, failed scans, empty scans, usable
    candidates, grouped boxes and frames with at least one box."""
    usable = F.size(
        F.filter(
            "candidates",
            lambda c: c.isNotNull() & c.x.isNotNull() & c.y.isNotNull() & c.w.isNotNull() & c.h.isNotNull(),
        )
    )
    nboxes = F.coalesce(F.size("boxes"), F.lit(0))
    nboxes = F.when(nboxes < 0, 0).otherwise(nboxes)
    return grouped_hits.groupBy("model").agg(
        F.count(F.lit(1)).alias("scans"),
        F.count(F.when(F.col("candidates").isNull(), 1)).alias("failed"),
        F.count(F.when(F.size("candidates") == 0, 1)).alias("empty"),
        F.coalesce(F.sum(F.when(F.col("candidates").isNotNull(), usable)), F.lit(0)).cast("bigint").alias("candidates"),
        F.sum(nboxes).cast("bigint").alias("boxes"),
        F.count(F.when(nboxes > 0, 1)).alias("frames_with_box"),
    )


def faces_per_window(grouped_hits: DataFrame, interval: str = "2 seconds") -> DataFrame:
    """Per camera, model and capture window: scanned frames, frames with a
    face and faces."""
    nboxes = F.coalesce(F.size("boxes"), F.lit(0))
    nboxes = F.when(nboxes < 0, 0).otherwise(nboxes)
    return (
        grouped_hits.where(F.col("event_time").isNotNull())
        .withColumn("window_start", times.floor_time("event_time", times.parse_interval_us(interval)))
        .groupBy("camera_id", "model", "window_start")
        .agg(
            F.count(F.lit(1)).alias("scanned"),
            F.count(F.when(nboxes > 0, 1)).alias("face_frames"),
            F.sum(nboxes).cast("bigint").alias("faces"),
        )
    )


def detector_flag_agreement(frames: DataFrame, per_identity: DataFrame) -> DataFrame:
    """Per camera: how the sent face flag and detector boxes agree, over
    frame identities that some hit row matched."""
    flags = frames.groupBy(*S.FRAME_IDENTITY).agg(F.max(F.col("face") == 1).alias("flag"))
    both = flags.join(per_identity.select(*S.FRAME_IDENTITY, "has_box"), list(S.FRAME_IDENTITY), "inner")
    f, b = F.col("flag"), F.col("has_box")
    return both.groupBy("camera_id").agg(
        F.count(F.when(f & b, 1)).alias("both"),
        F.count(F.when(f & ~b, 1)).alias("flag_only"),
        F.count(F.when(~f & b, 1)).alias("box_only"),
        F.count(F.when(~f & ~b, 1)).alias("neither"),
    )


__all__ = [
    "boxes_per_identity",
    "detect_faces",
    "detect_with_each",
    "detector_flag_agreement",
    "detector_hits_summary",
    "distinct_hits",
    "faces_per_window",
    "flag_from_hits",
    "group_detections",
    "load_cascade",
    "match_boxes",
    "sorted_boxes",
]
