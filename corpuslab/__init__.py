"""corpuslab: corpus analytics and topic modelling on Spark.

The package turns a landing area of report text into cleaned documents, term
statistics, vocabularies, count and TF-IDF vectors, LDA topic models and the
distribution summaries analysts chart. Every step is a DataFrame transformation
that Spark plans and distributes; only bounded results (a vocabulary, model
matrices, per-topic summaries) ever reach the driver.

Sub-packages:

* ``functions``  column expressions: tokenisers, base names, key hashes.
* ``sources``    readers and writers: tables, text folders, delimited outputs.
* ``operators``  DataFrame-to-DataFrame building blocks.
* ``plans``      the jobs: each composes operators into one end-to-end result.
* ``streaming``  incremental versions of the jobs on Structured Streaming.
"""

__version__ = "0.1.0"
