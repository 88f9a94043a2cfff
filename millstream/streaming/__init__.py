"""Structured Streaming: tables that follow topics, and stateful operators.

Stateful operators use ``applyInPandasWithState`` keyed by series (or device or
node); each group's rows of a micro-batch are processed in arrival order and
the carried state (open windows, incomplete block, running totals, last value)
is kept in Spark's checkpointed state store, so a restarted query continues
exactly where it stopped.
"""
