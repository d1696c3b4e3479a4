"""tallyframe: batch and streaming text, follower-graph and sparse-matrix jobs on Spark.

Every operator is a function from DataFrames to a DataFrame made of Spark's
built-in expressions, so Catalyst plans it and the same code runs on a laptop
or on a cluster. Sub-packages:

* ``functions`` - column expressions (white space, words, number text).
* ``sources`` - readers and writers for the plain-text formats.
* ``operators`` - the DataFrame operators of the three workloads.
* ``plans`` - end-to-end jobs that read tables, write outputs and return results.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
