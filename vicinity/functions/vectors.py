"""Distance expressions over fixed-length ``array<double>`` feature columns.

Both forms add the squared differences left to right in feature order, so they
round identically to each other and to any other exact implementation. Up to
``UNROLL_LIMIT`` positions the sum is unrolled into plain arithmetic that Spark
compiles into the surrounding stage. Wider vectors use one ``zip_with`` and
``aggregate`` pair: fully unrolled code for them grows past the size the JVM
compiles to machine code, which makes the whole fused stage slow.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widest vector whose expressions are written out position by position.
UNROLL_LIMIT = 16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squared_euclidean(a: Column | str, b: Column | str, dims: int) -> Column:
    """Sum over positions 0..dims-1 of (a[i] - b[i])^2, added left to right."""
    if dims < 1:
        raise ValueError("dims must be at least 1")
    a, b = _col(a), _col(b)
    if dims > UNROLL_LIMIT:
        squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0.0), lambda acc, t: acc + t)
    total = None
    for i in range(dims):
        d = a[i] - b[i]
        term = d * d
        total = term if total is None else total + term
    return total


def euclidean(a: Column | str, b: Column | str, dims: int) -> Column:
    """Unweighted Euclidean distance between two feature arrays of length ``dims``."""
    return F.sqrt(squared_euclidean(a, b, dims))


def _summed(terms: Column, dims: int) -> Column:
    """The first ``dims`` elements of an array, added left to right."""
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) if dims > UNROLL_LIMIT else reduce(add, (terms[i] for i in range(dims)))


def manhattan(a: Column | str, b: Column | str, dims: int) -> Column:
    """Sum over the positions of |a[i] - b[i]|."""
    return _summed(F.zip_with(_col(a), _col(b), lambda x, y: F.abs(x - y)), dims)


def cosine(a: Column | str, b: Column | str, dims: int) -> Column:
    """One less the cosine of the angle between two vectors: 0 if both are all zeros, 1 if only one is."""
    a, b = _col(a), _col(b)
    dot, aa, bb = (_summed(F.zip_with(x, y, lambda u, v: u * v), dims) for x, y in ((a, b), (a, a), (b, b)))
    apart = F.lit(1.0) - F.try_divide(dot, F.sqrt(aa * bb))
    return F.when((aa == 0) & (bb == 0), F.lit(0.0)).otherwise(F.coalesce(apart, F.lit(1.0)))
