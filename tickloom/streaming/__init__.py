"""Structured Streaming jobs. Each checkpoints its progress next to its output and is restartable.

Bounded state is kept in Spark's state store. Jobs that accept arbitrarily late ticks would need
unbounded state, so they merge each micro-batch into the affected days of a stored table instead.
"""
