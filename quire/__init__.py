"""quire: book catalogue, review and site-traffic analytics on Spark.

The package is a set of functions from DataFrames to DataFrames:

- `quire.functions`: column expressions (tokens, lengths, rounding, URL parts).
- `quire.sources`: table schemas, file readers and writers.
- `quire.operators`: catalogue, review, traffic, text, update and graph jobs.
- `quire.plans`: end-to-end jobs over a folder of stored tables.
- `quire.streaming`: the incremental versions of the traffic and review jobs.
"""
