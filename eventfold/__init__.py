"""eventfold: event-log analytics on Spark.

Raw topic logs (key/value bytes in a broker envelope), relational tables and
text files are decoded, joined, counted and folded into current-state tables
with plain DataFrame functions.  Every operator builds a Catalyst plan; the
same functions run on batch DataFrames and on Structured Streaming
DataFrames wherever Spark allows the operation on a stream.

Layout:

* ``sources``   – reading topic logs, text, CSV and relational tables.
* ``functions`` – column expressions: Avro frames, base64, JSON, names, time.
* ``operators`` – reusable DataFrame -> DataFrame steps (keyed tables, joins,
  payload jobs, sequences, graphs, statistics).
* ``plans``     – end-to-end jobs of the transit, risk and application feeds.
* ``streaming`` – running jobs as checkpointed streams and their sinks.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
