"""quillspark: Spark-native analytics for streams of short social posts.

The package collects posts into JSON-lines archives, explores them with SQL,
turns their text into hashed character-bigram count vectors, clusters them
with k-means, scores live streams against a saved model, and moves records
between files, message topics and keyed tables.  Every job is a DataFrame
plan (batch or Structured Streaming); nothing passes whole through the
Spark driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
