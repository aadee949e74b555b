"""Memoization of column expressions."""

from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from pyspark import SparkContext
from pyspark.sql import Column

Arguments = ParamSpec("Arguments")


def reused(func: Callable[Arguments, Column]) -> Callable[Arguments, Column]:
    """Memoize a column expression builder for calls with only positional string or integer arguments.

    Each expression node costs several JVM calls, and a streaming job rebuilds the same plans for every
    micro-batch. Expressions are immutable and session-independent, so they can be cached for the JVM's lifetime.
    """
    cache: dict[tuple, Column] = {}

    @wraps(func)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Column:
        if kwargs or not all(isinstance(arg, str | int) for arg in args):
            return func(*args, **kwargs)
        key = (SparkContext._gateway, *args)
        if key not in cache:
            cache[key] = func(*args)
        return cache[key]

    return wrapper
