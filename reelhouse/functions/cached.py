"""Reuse of Column expressions within one Spark application.

The refresh plan is a few hundred built-in expressions; building them through
the Python-JVM bridge takes a noticeable fraction of a second per job.
Column objects are immutable, so the same ones are reused by every plan of
the running SparkContext and rebuilt when a new context starts.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(fn):
    """Memoise ``fn(*args)`` for the active SparkContext."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        owner = id(sc._jsc) if sc is not None else None
        if cache.get("owner") != owner:
            cache.clear()
            cache["owner"] = owner
        if args not in cache:
            cache[args] = fn(*args)
        return cache[args]

    return wrapper
