"""framestream: Spark-native jobs for tables and streams of camera frames.

Frames arrive as JSON wire records on a topic (or an archive of one).  The
library parses and validates them, decodes raw BGR pixels, runs image
operators (rescale, grayscale, convolution, blur, box drawing, cascade face
detection) as Arrow-batched UDFs, counts face frames per camera and window,
restores playback order, reconciles capture logs, and writes the results to
files or Kafka, as batch jobs or Structured Streaming queries.

Subpackages:

* ``sources``   -- readers and writers (topic archives, Kafka, clips, logs, sinks)
* ``functions`` -- column expressions and per-frame NumPy helpers
* ``operators`` -- composable ``DataFrame -> DataFrame`` steps
* ``streaming`` -- Structured Streaming jobs with checkpointed state
* ``plans``     -- whole jobs that read a folder of tables and return a result
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
