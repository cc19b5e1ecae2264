"""tagset: build multi-label training sets and evaluate multi-label models on Spark.

The package is a set of lazy DataFrame functions:

* ``tagset.sources``   - readers for the catalogue, top lists, evaluation documents,
  tab-separated exports and TFRecord shards, each with a declared schema.
* ``tagset.functions`` - Column expressions (tokenising tag lists, cleaning and
  ranking score maps, per-example overlap).
* ``tagset.operators`` - DataFrame transforms (tag counts, vocabulary indexing,
  manifest building, predictions, metrics, validation, versioned tables).
* ``tagset.plans``     - end-to-end jobs and the named queries built from them.
* ``tagset.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
