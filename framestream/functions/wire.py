"""Column expressions for the JSON wire record of one frame.

A record's ``value`` is UTF-8 JSON with the fields ``cameraId``, ``frameId``,
``rows``, ``cols``, ``face`` (JSON integers), ``timestamp`` (a number of epoch
seconds) and ``data`` (standard padded base64 of the raw BGR pixels).  Extra
fields, key order and spacing are ignored.

Parsing is a single pass of built-in expressions: ``try_parse_json`` turns the
text into a VARIANT once, ``schema_of_variant`` checks each field's JSON type
exactly (a string ``"5"`` is not an integer), and the payload is validated by a
regular expression and arithmetic on its length, so the error of a record is
known without decoding the pixels.  Decoding (``unbase64``) is a separate
column that Catalyst prunes whenever a job does not use the pixels.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framestream import schemas as S
from framestream.functions import jpeg, times

_INT_FIELDS = {"cameraId": "int", "frameId": "bigint", "rows": "int", "cols": "int", "face": "int"}
_INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}

# Standard base64 alphabet with at most two padding characters at the end.
_BASE64_CHARS = r"^[A-Za-z0-9+/]*={0,2}\z"

# Epoch seconds of the years 1 to 9999, which a timestamp can hold.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _json_type(v: Column, name: str) -> Column:
    """JSON type of one top-level field: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID for null, OBJECT<...>, ARRAY<...>; null when absent."""
    return F.schema_of_variant(_field(v, name))


def base64_decoded_length(data: Column) -> Column:
    """Bytes that a valid padded base64 string decodes to."""
    pad = F.when(data.endswith("=="), 2).when(data.endswith("="), 1).otherwise(0)
    return (F.length(data) / 4).cast("bigint") * 3 - pad


def is_padded_base64(data: Column) -> Column:
    """True when ``data`` is standard padded base64 with no line breaks."""
    return (F.length(data) % 4 == 0) & data.rlike(_BASE64_CHARS)


@contextmanager
def _duplicate_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """JSON objects that repeat a key stay readable (the last value counts).
    Spark reads the setting when an expression is resolved."""
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


_SHORT = {"cameraId": "cam", "frameId": "fid", "timestamp": "ts", "rows": "rows", "cols": "cols", "data": "data", "face": "face"}


def with_parsed(df: DataFrame, value: str = "value", name: str = "_p", encoding: str = "raw") -> DataFrame:
    """Add struct column ``name``: the parse of wire values in column ``value``.

    Struct fields: camera_id INT, frame_id BIGINT, event_time TIMESTAMP_NTZ,
    height INT, width INT, face INT, data STRING (still base64), pixels
    BINARY and error STRING.  Typed fields are null for 'unreadable' and
    'missing'.  With ``encoding="raw"`` data holds rows x cols x 3 BGR bytes
    and ``pixels`` is left null (decode with :func:`decode_payload` when
    needed); with ``encoding="jpeg"`` data is a JPEG, ``pixels`` its decoded
    BGR bytes, and a JPEG that does not decode to rows x cols is 'bad_image'.

    The work is staged in three projections -- parse the text once, read the
    field types and values once, then classify -- so that no expensive
    expression is evaluated again inside the branches of a CASE.
    """
    keep = [F.col(c) for c in df.columns]
    text = F.col(value).cast("string")
    utf8_ok = F.col(value).isNotNull() & F.is_valid_utf8(text)
    with _duplicate_keys_allowed(df.sparkSession):
        a = df.select(*keep, utf8_ok.alias("_w_utf8"), F.when(utf8_ok, F.try_parse_json(text)).alias("_w_v"))

    v = F.col("_w_v")
    fields = [F.schema_of_variant(v).startswith("OBJECT<").alias("_w_obj")]
    for field, short in _SHORT.items():
        fields.append(_json_type(v, field).alias(f"_w_t_{short}"))
    for field in _INT_FIELDS:
        fields.append(F.try_variant_get(v, f"$.{field}", "bigint").alias(f"_w_{_SHORT[field]}"))
    fields.append(F.try_variant_get(v, "$.timestamp", "decimal(38,6)").alias("_w_ts"))
    fields.append(F.try_variant_get(v, "$.data", "string").alias("_w_data"))
    b = a.select(*keep, "_w_utf8", (v.isNull()).alias("_w_vnull"), *fields)

    wrong = []
    absent = []
    for field, short in _SHORT.items():
        t = F.col(f"_w_t_{short}")
        present = t.isNotNull() & (t != F.lit("VOID"))
        absent.append(~present)
        if field in _INT_FIELDS:
            lo, hi = _INT_RANGES[_INT_FIELDS[field]]
            fits = (t == F.lit("BIGINT")) & F.col(f"_w_{short}").between(lo, hi)
            wrong.append(present & ~F.coalesce(fits, F.lit(False)))
        elif field == "timestamp":
            numeric = (t == F.lit("BIGINT")) | (t == F.lit("DOUBLE")) | (t == F.lit("FLOAT")) | t.startswith("DECIMAL(")
            fits = F.col("_w_ts").between(_FIRST_SECOND, _LAST_SECOND)
            wrong.append(present & ~(numeric & F.coalesce(fits, F.lit(False))))
        else:  # data
            wrong.append(present & (t != F.lit("STRING")))

    def any_of(cols):
        out = cols[0]
        for c in cols[1:]:
            out = out | c
        return out

    unreadable = ~F.col("_w_utf8") | F.col("_w_vnull") | ~F.coalesce(F.col("_w_obj"), F.lit(False)) | any_of(wrong)
    missing = any_of(absent)
    c = b.select(*keep, *[F.col(x) for x in b.columns if x.startswith("_w_")], unreadable.alias("_w_unreadable"), missing.alias("_w_missing"))
    if encoding == "jpeg":
        # decode once, in its own projection; the image's size is checked below
        jpeg.register(df.sparkSession)
        readable = ~F.col("_w_unreadable") & ~F.col("_w_missing") & is_padded_base64(F.col("_w_data"))
        c = c.withColumn("_w_img", F.when(readable, jpeg.decode(F.unbase64(F.col("_w_data")))))
    elif encoding != "raw":
        raise ValueError("encoding must be 'raw' or 'jpeg'")
    # The result leaves through a one-row generator.  A filter on it (such
    # as error IS NULL) cannot be pushed below a generator, so Catalyst does
    # not inline the whole parse into the filter and evaluate it twice.
    flat = c.select(*keep, F.inline(F.array(_classified(encoding))))
    fields = [f.name for f in _CLASSIFIED_FIELDS]
    return flat.select(*keep, F.struct(*[F.col(f"_w_o_{f}").alias(f) for f in fields]).alias(name))


def _classified(encoding: str = "raw") -> Column:
    camera_id = F.col("_w_cam").cast("int")
    frame_id = F.col("_w_fid")
    rows = F.col("_w_rows").cast("int")
    cols = F.col("_w_cols").cast("int")
    face = F.col("_w_face").cast("int")
    in_range = F.col("_w_ts").between(_FIRST_SECOND, _LAST_SECOND)
    micros = F.when(in_range, (F.col("_w_ts").cast("decimal(20,6)") * F.lit(1_000_000)).cast("bigint"))
    data = F.col("_w_data")
    unreadable = F.col("_w_unreadable")
    missing = F.col("_w_missing")

    expected = rows.cast("decimal(10,0)") * cols.cast("decimal(10,0)") * 3  # may exceed 64 bits
    bad_payload = ~is_padded_base64(data)
    if encoding == "jpeg":
        img = F.col("_w_img")
        bad_image = (rows < 1) | (cols < 1) | img.isNull() | (img.height != rows) | (img.width != cols)
        pixels = img.payload
    else:
        bad_image = (rows < 1) | (cols < 1) | (base64_decoded_length(data) != expected)
        pixels = F.lit(None).cast("binary")

    error = (
        F.when(unreadable, F.lit(S.ERR_UNREADABLE))
        .when(missing, F.lit(S.ERR_MISSING))
        .when(bad_payload, F.lit(S.ERR_BAD_PAYLOAD))
        .when(bad_image, F.lit(S.ERR_BAD_IMAGE))
    )
    typed_ok = ~(unreadable | missing)
    return F.struct(
        F.when(typed_ok, camera_id).alias("_w_o_camera_id"),
        F.when(typed_ok, frame_id).alias("_w_o_frame_id"),
        F.when(typed_ok, times.from_micros(micros)).alias("_w_o_event_time"),
        F.when(typed_ok, rows).alias("_w_o_height"),
        F.when(typed_ok, cols).alias("_w_o_width"),
        F.when(typed_ok, face).alias("_w_o_face"),
        F.when(typed_ok, data).alias("_w_o_data"),
        F.when(error.isNull(), pixels).alias("_w_o_pixels"),
        error.alias("_w_o_error"),
    )


_CLASSIFIED_FIELDS = T.StructType(
    [
        T.StructField("camera_id", T.IntegerType()),
        T.StructField("frame_id", T.LongType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("face", T.IntegerType()),
        T.StructField("data", T.StringType()),
        T.StructField("pixels", T.BinaryType()),
        T.StructField("error", T.StringType()),
    ]
).fields


def decode_payload(data: Column, error: Column) -> Column:
    """Pixel bytes of a valid record (null when the record has an error)."""
    return F.when(error.isNull(), F.unbase64(data))


def encode_payload(payload: Column) -> Column:
    """Standard padded base64 without line breaks."""
    return F.regexp_replace(F.base64(payload), r"[\r\n]", "")


def serialize_value(
    camera_id: Column,
    frame_id: Column,
    event_time: Column,
    height: Column,
    width: Column,
    payload: Column,
    face: Column,
) -> Column:
    """The seven-field JSON wire value (UTF-8 BINARY) of a frame.

    ``timestamp`` is written as a decimal with exactly six fractional digits, so
    it round-trips to the microsecond; sizes and ids are copied, never recomputed.
    """
    seconds = (times.to_micros(event_time).cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(38,6)")
    body = F.to_json(
        F.struct(
            camera_id.alias("cameraId"),
            frame_id.alias("frameId"),
            seconds.alias("timestamp"),
            height.alias("rows"),
            width.alias("cols"),
            encode_payload(payload).alias("data"),
            face.alias("face"),
        )
    )
    return F.encode(body, "UTF-8")


def camera_key(camera_id: Column) -> Column:
    """Message key: the camera id as ASCII decimal digits."""
    return F.encode(camera_id.cast("string"), "UTF-8")
