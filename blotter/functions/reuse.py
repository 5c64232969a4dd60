"""Reuse of built column expressions within one Spark application.

Building an expression tree from Python costs one call into the JVM per
node; the rule and mapping expressions have hundreds of nodes.  Unresolved
expressions are reusable across DataFrames, so each is built once per
application and looked up after that.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark import SparkContext

V = TypeVar("V")

_BUILT: dict[tuple[str, Hashable], object] = {}
_APP: list[str] = []


def built_once(key: Hashable, build: Callable[[], V]) -> V:
    """The value ``build()`` returned for ``key`` in the running Spark application."""
    sc = SparkContext._active_spark_context
    app = sc.applicationId if sc is not None else ""
    if _APP != [app]:
        _BUILT.clear()
        _APP[:] = [app]
    if (app, key) not in _BUILT:
        _BUILT[(app, key)] = build()
    return _BUILT[(app, key)]
