"""Continuous loads with Structured Streaming.

Delivered files are picked up from a landing folder as they arrive.
Loads into bronze and silver use ``foreachBatch`` and write each
micro-batch under a load id derived from its batch id, overwriting that
partition; a micro-batch replayed after a restart therefore replaces its
own output instead of adding to it.  Running totals keep their state in
the streaming state store and resume from the checkpoint.
"""
