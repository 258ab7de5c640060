"""Checkpointed Structured Streaming jobs built from the batch operators.

Exactly-once output comes from two patterns:

* file sinks, whose commit log lists the files of every finished batch, for
  append-only outputs (log archives, set-aside lines);
* ``foreachBatch`` writing each micro-batch to a folder named by its batch id in
  overwrite mode, so a batch replayed after a failure replaces its own output.
  Stateful aggregates in update mode are stored this way and read back as the
  newest row per key.
"""
