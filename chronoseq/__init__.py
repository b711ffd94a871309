"""chronoseq: turn longitudinal event tables into model-ready sequence datasets on Spark.

The library is a set of DataFrame-to-DataFrame operators:

* ``sources``   readers and writers (Parquet tables, delimited extracts, dataset bundles)
* ``functions`` column expressions (time offsets, number parsing, labels)
* ``operators`` joins, ranking, vocabularies, sequences, tensors, models, reports, profiling
* ``plans``     the two dataset jobs (lookback and episode) and the named queries built on them
* ``streaming`` incremental upkeep of a code vocabulary from a stream of event batches
"""

__version__ = "0.1.0"
