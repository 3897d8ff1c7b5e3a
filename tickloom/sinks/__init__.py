"""Atomic, idempotent writers: failed runs expose no partial output and reruns add no duplicates.

These sinks never delete data. Superseded output stays in storage until its owner removes it.
"""
