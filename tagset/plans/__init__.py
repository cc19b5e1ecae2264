"""End-to-end jobs and named queries.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame (queries whose job writes files run
those writes first and return what they wrote).

* ``catalogue``   - the training-set job: tag counts, vocabulary, candidates, manifest
* ``evaluation``  - the evaluation job: predictions and every metric report
* ``quality``     - clean/quarantine splits of metadata, top lists, documents, files
* ``exports``     - label map, tag counts and TFRecord exports, read back
* ``tables``      - keyed upserts and the partitioned evaluation store
* ``marks``       - best row per key
* ``approximate`` - counts within a stated error

``*_sql`` modules hold the expected results as DuckDB SQL over the same tables.
"""
