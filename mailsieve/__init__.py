"""mailsieve: email analytics and spam classification on Apache Spark.

The package turns stored mail, raw intake, mailbox logs and prediction logs into
labelled corpora, mailbox state, bag-of-words features, trained classifiers,
predictions and audit reports, using DataFrames, Spark ML and Structured
Streaming only.

Layout:

* ``sources``   - readers and writers for the tables and logs.
* ``functions`` - column expressions (JSON fields, ISO times, ids, tokens).
* ``operators`` - DataFrame to DataFrame building blocks.
* ``models``    - Spark ML pipelines, config translation and the model registry.
* ``streaming`` - checkpointed streaming jobs over the same operators.
* ``plans``     - end-to-end jobs of signature ``(spark, root)`` where ``root`` is
  the folder holding the tables as ``<name>.parquet``.
"""

__version__ = "0.1.0"
