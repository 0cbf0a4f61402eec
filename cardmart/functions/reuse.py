"""Caching for column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once[Built](build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the column expressions returned by `build`. Callers must not mutate the cached result.

    Every operator in an expression costs a dozen JVM calls, which adds up to seconds across the
    loads in a run. Columns are backed by JVM objects, so the cache key includes the SparkContext.
    """

    @lru_cache(maxsize=256)
    def build_cached(_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
