"""Image operators on tables and streams of frames.

Each operator is one Arrow-batched scalar UDF over ``payload`` (raw BGR bytes)
plus built-in expressions for sizes and errors.  Scalar UDFs keep the rest of
the plan intact: Catalyst still prunes unused columns (an unused blur is never
run) and evaluates camera and time filters before the UDF.  Pixels
cross to Python workers in Arrow batches and never reach the driver.

The helpers live in :mod:`framestream.functions.pixels`; this module's
functions are pickled by value, so executors need no installed copy of the
package.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

import framestream
from framestream import schemas as S
from framestream.functions import jpeg, pixels
from framestream.session import in_small_batches

cloudpickle.register_pickle_by_value(framestream)

_GRAY_TYPE = T.StructType([T.StructField("gray", T.BinaryType()), T.StructField("mean_gray", T.DoubleType())])
_IMAGE_TYPE = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("payload", T.BinaryType()),
    ]
)


def _frames(payload: pa.Array, height: pa.Array, width: pa.Array):
    """Yield (index, image or None) for each row of an Arrow batch."""
    for i, (buf, h, w) in enumerate(zip(payload.to_pylist(), height.to_pylist(), width.to_pylist())):
        if buf is None or h is None or w is None or h < 1 or w < 1 or len(buf) != h * w * 3:
            yield i, None
        else:
            yield i, pixels.as_image(buf, h, w)


def _binary(values) -> pa.Array:
    return pa.array(values, type=pa.binary())


# -- decode -----------------------------------------------------------------


def decode_frames(records: DataFrame) -> DataFrame:
    """Raw BGR payloads as image values: size, channel count, mode and bytes.

    Keeps valid records and those whose pixel data does not match their size
    ('bad_image', image columns null).  A payload is never reinterpreted with
    another size.  Pure built-in expressions; no pixel is copied.
    """
    ok = F.col("error").isNull()
    return records.where(ok | (F.col("error") == S.ERR_BAD_IMAGE)).select(
        *S.RECORD_KEY,
        "camera_id",
        "frame_id",
        F.when(ok, F.col("height")).alias("image_height"),
        F.when(ok, F.col("width")).alias("image_width"),
        F.when(ok, F.lit(3)).alias("n_channels"),
        F.when(ok, F.lit(S.MODE_BGR)).alias("mode"),
        F.when(ok, F.col("payload")).alias("data"),
        "error",
    )


def image_struct(origin: Column | None = None) -> Column:
    """Spark's image schema (origin, height, width, nChannels, mode, data)
    for a valid raw frame, so image-source tools can consume it."""
    return F.struct(
        (origin if origin is not None else F.lit(None).cast("string")).alias("origin"),
        F.col("height").alias("height"),
        F.col("width").alias("width"),
        F.lit(3).alias("nChannels"),
        F.lit(S.MODE_BGR).alias("mode"),
        F.col("payload").alias("data"),
    )


def encode_jpeg(frames: DataFrame, quality: int = 95, column: str = "jpeg") -> DataFrame:
    """Add ``column``: each frame's pixels as a JPEG at ``quality`` (JVM codec)."""
    jpeg.register(frames.sparkSession)
    return frames.withColumn(column, jpeg.encode(F.col("payload"), F.col("height"), F.col("width"), quality))


def decode_jpeg(frames: DataFrame, column: str = "jpeg") -> DataFrame:
    """Replace ``payload``, ``height`` and ``width`` with the decoded JPEG in
    ``column``; a payload that does not decode sets ``error`` to 'bad_image'."""
    jpeg.register(frames.sparkSession)
    previous = F.col("error") if "error" in frames.columns else F.lit(None).cast("string")
    return (
        frames.withColumn("_d", jpeg.decode(F.col(column)))
        .withColumn("height", F.col("_d.height"))
        .withColumn("width", F.col("_d.width"))
        .withColumn("payload", F.col("_d.payload"))
        .withColumn("error", F.when(F.col("_d").isNull(), F.lit(S.ERR_BAD_IMAGE)).otherwise(previous))
        .drop("_d")
    )


# -- rescale ----------------------------------------------------------------


@F.arrow_udf(T.BinaryType())
def _rescale_udf(payload: pa.Array, height: pa.Array, width: pa.Array, out_h: pa.Array, out_w: pa.Array) -> pa.Array:
    oh = out_h.to_pylist()
    ow = out_w.to_pylist()
    out = [None] * len(payload)
    for i, img in _frames(payload, height, width):
        if img is not None and oh[i] and ow[i] and oh[i] > 0 and ow[i] > 0:
            out[i] = pixels.area_resize(img, oh[i], ow[i]).tobytes()
    return _binary(out)


def rescale_size(side: Column, percent: float) -> Column:
    """floor(side * percent / 100), in exact integer arithmetic when possible."""
    if float(percent).is_integer():
        return F.floor(side.cast("bigint") * int(percent) / 100).cast("int")
    return F.floor(side.cast("double") * float(percent) / 100.0).cast("int")


def rescale_frames(frames: DataFrame, percent: float = 75) -> DataFrame:
    """Shrink each frame to ``percent`` of each side by area averaging.

    Adds ``out_height``, ``out_width`` and replaces ``payload``; a side that
    would be 0 sets ``error`` to 'bad_size' and the payload to null.
    """
    oh = rescale_size(F.col("height"), percent)
    ow = rescale_size(F.col("width"), percent)
    df = in_small_batches(frames).withColumn("out_height", oh).withColumn("out_width", ow)
    bad = (F.col("out_height") < 1) | (F.col("out_width") < 1)
    previous = F.col("error") if "error" in frames.columns else F.lit(None).cast("string")
    return df.withColumn(
        "payload",
        F.when(~bad, _rescale_udf("payload", "height", "width", "out_height", "out_width")),
    ).withColumn("error", F.when(bad, F.lit(S.ERR_BAD_SIZE)).otherwise(previous))


# -- grayscale --------------------------------------------------------------


@F.arrow_udf(_GRAY_TYPE)
def _gray_udf(payload: pa.Array, height: pa.Array, width: pa.Array) -> pa.Array:
    grays = [None] * len(payload)
    means = [None] * len(payload)
    for i, img in _frames(payload, height, width):
        if img is not None:
            g = pixels.to_gray(img)
            grays[i] = g.tobytes()
            means[i] = float(g.mean())
    return pa.StructArray.from_arrays([_binary(grays), pa.array(means, pa.float64())], names=["gray", "mean_gray"])


def grayscale_frames(frames: DataFrame) -> DataFrame:
    """Add ``gray`` (one luma byte per pixel) and ``mean_gray``; the colour
    payload is unchanged."""
    g = _gray_udf("payload", "height", "width")
    return in_small_batches(frames).withColumn("_g", g).withColumn("gray", F.col("_g.gray")).withColumn(
        "mean_gray", F.col("_g.mean_gray")
    ).drop("_g")


# -- convolution and blur ---------------------------------------------------


def _convolve_udf(kernel: np.ndarray):
    kernel = np.asarray(kernel, dtype=np.float64)
    factors = pixels.separable_factors(kernel)

    @F.arrow_udf(T.BinaryType())
    def convolve(payload: pa.Array, height: pa.Array, width: pa.Array) -> pa.Array:
        out = [None] * len(payload)
        for i, img in _frames(payload, height, width):
            if img is not None:
                out[i] = pixels.convolve(img, kernel, factors).tobytes()
        return _binary(out)

    return convolve


def convolve_frames(frames: DataFrame, kernel: Sequence[Sequence[float]] | np.ndarray) -> DataFrame:
    """Circular 2-D convolution of each channel with ``kernel``, truncated to
    8 bits (see :func:`framestream.functions.pixels.convolve`).  The kernel
    travels with the UDF; it is small and fixed per job."""
    return in_small_batches(frames).withColumn("payload", _convolve_udf(np.asarray(kernel))("payload", "height", "width"))


def blur_frames(frames: DataFrame, sigma: float = 2) -> DataFrame:
    """Blur every frame with the normalised Gaussian of ``sigma`` (12 x 12 for
    sigma 2).  The kernel is not centred, so the picture moves 3 sigma pixels
    down and right and wraps around."""
    return convolve_frames(frames, pixels.gaussian_kernel(sigma))


# -- boxes ------------------------------------------------------------------


def _draw_udf(color, thickness):
    @F.arrow_udf(T.BinaryType())
    def draw(payload: pa.Array, height: pa.Array, width: pa.Array, boxes: pa.Array) -> pa.Array:
        lists = boxes.to_pylist()
        out = [None] * len(payload)
        for i, img in _frames(payload, height, width):
            if img is None:
                continue
            bx = [(b["x"], b["y"], b["w"], b["h"]) for b in (lists[i] or []) if b is not None and None not in b.values()]
            out[i] = pixels.draw_outlines(img, bx, color, thickness).tobytes() if bx else img.tobytes()
        return _binary(out)

    return draw


def draw_boxes(frames: DataFrame, boxes: str = "boxes", color=(0, 255, 0), thickness: int = 2) -> DataFrame:
    """Outline each box of ``boxes`` on the colour frame (green, 2 pixels by
    default) and add ``n_boxes``.  Frames without boxes keep their bytes."""
    n = F.coalesce(F.size(F.col(boxes)), F.lit(0))
    n = F.when(n < 0, 0).otherwise(n)
    drawn = _draw_udf(tuple(int(c) for c in color), int(thickness))("payload", "height", "width", boxes)
    return in_small_batches(frames).withColumn("n_boxes", n.cast("int")).withColumn("payload", drawn)


# -- user functions ---------------------------------------------------------


def _map_udf(steps: tuple[Callable[[np.ndarray], np.ndarray], ...]):
    @F.arrow_udf(_IMAGE_TYPE)
    def apply(payload: pa.Array, height: pa.Array, width: pa.Array) -> pa.Array:
        hs, ws, cs, bufs = [None] * len(payload), [None] * len(payload), [None] * len(payload), [None] * len(payload)
        for i, img in _frames(payload, height, width):
            if img is None:
                continue
            out = img
            for step in steps:
                out = step(out)
            out = np.ascontiguousarray(out, dtype=np.uint8)
            hs[i], ws[i] = int(out.shape[0]), int(out.shape[1])
            cs[i] = int(out.shape[2]) if out.ndim == 3 else 1
            bufs[i] = out.tobytes()
        return pa.StructArray.from_arrays(
            [pa.array(hs, pa.int32()), pa.array(ws, pa.int32()), pa.array(cs, pa.int32()), _binary(bufs)],
            names=["height", "width", "n_channels", "payload"],
        )

    return apply


def map_frames(frames: DataFrame, *steps: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Apply a chain of ``ndarray -> ndarray`` functions to every frame.

    Each step receives the previous step's uint8 array ((h, w, 3) at first).
    The result replaces ``payload``, ``height`` and ``width`` and adds
    ``n_channels``.  All steps run in one Arrow UDF, so a chain costs one
    trip to Python per batch.
    """
    m = _map_udf(tuple(steps))("payload", "height", "width")
    return (
        in_small_batches(frames).withColumn("_m", m)
        .withColumn("height", F.col("_m.height"))
        .withColumn("width", F.col("_m.width"))
        .withColumn("n_channels", F.col("_m.n_channels"))
        .withColumn("payload", F.col("_m.payload"))
        .drop("_m")
    )
