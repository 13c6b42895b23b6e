"""JPEG coding of frames inside Spark, through the JDK's ImageIO.

The codec is a small Java class (``java/FrameJpeg.java``) registered as three
SQL functions, so coding runs in the executors' JVMs next to the data with
no Python round trip:

* ``frame_jpeg_encode(bgr, height, width, quality) -> BINARY``
* ``frame_jpeg_decode(jpeg) -> STRUCT<height INT, width INT, payload BINARY>``
* ``frame_jpeg_split(content) -> ARRAY<BINARY>``, the images of a Motion JPEG file

The class is compiled with the JDK's ``javac`` the first time a process
needs it, and added to the session with ``ADD JAR``, which ships the jar to
the executors.  Decoded pixels are what ImageIO returns; JPEG is lossy, so
they differ slightly from the encoded frame.
"""

from __future__ import annotations

import glob
import os
import subprocess
import tempfile
import zipfile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENCODE = "frame_jpeg_encode"
DECODE = "frame_jpeg_decode"
SPLIT = "frame_jpeg_split"
DECODED_TYPE = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

_SOURCE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "java", "FrameJpeg.java")
_jar_path: str | None = None


def _build_jar(spark: SparkSession) -> str:
    """Compile the codec class against Spark's jars and pack it (once per process)."""
    global _jar_path
    if _jar_path and os.path.exists(_jar_path):
        return _jar_path
    build = tempfile.mkdtemp(prefix="framestream-codec-")
    classes = os.path.join(build, "classes")
    os.makedirs(classes)
    spark_jars = spark.sparkContext._jvm.System.getProperty("java.class.path")
    subprocess.run(
        ["javac", "-nowarn", "-cp", spark_jars, "-d", classes, _SOURCE],
        check=True,
        capture_output=True,
    )
    jar = os.path.join(build, "framestream-codec.jar")
    with zipfile.ZipFile(jar, "w") as z:
        for path in glob.glob(os.path.join(classes, "**", "*.class"), recursive=True):
            z.write(path, os.path.relpath(path, classes))
    _jar_path = jar
    return jar


def register(spark: SparkSession) -> None:
    """Make the JPEG functions available in ``spark`` (idempotent)."""
    if all(map(spark.catalog.functionExists, (ENCODE, DECODE, SPLIT))):
        return
    spark.sql(f"ADD JAR '{_build_jar(spark)}'")
    spark.udf.registerJavaFunction(ENCODE, "framestream.codec.FrameJpeg$Encode", T.BinaryType())
    spark.udf.registerJavaFunction(DECODE, "framestream.codec.FrameJpeg$Decode", DECODED_TYPE)
    spark.udf.registerJavaFunction(SPLIT, "framestream.codec.FrameJpeg$Split", T.ArrayType(T.BinaryType()))


def encode(payload: Column, height: Column, width: Column, quality: int = 95) -> Column:
    return F.call_function(ENCODE, payload, height, width, F.lit(int(quality)))


def decode(jpeg: Column) -> Column:
    return F.call_function(DECODE, jpeg)


def split(content: Column) -> Column:
    """The whole images of Motion JPEG content, up to the first that is cut off."""
    return F.call_function(SPLIT, content)
