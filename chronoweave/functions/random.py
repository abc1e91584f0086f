"""Repeatable pseudo-random numbers.

A task that is retried, or a job that is rerun, must draw the same numbers,
so randomness is a pure function of a seed and the row's identity.  The
generator is a Lehmer (multiplicative congruential) sequence modulo the
Mersenne prime 2^31 - 1: each identity component is folded in with one
multiply-add step, then a few plain steps mix the state.  Every product
stays below 2^62, so the arithmetic is exact in 64-bit integers, and any SQL
engine can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODULUS = 2147483647      # 2^31 - 1
MULTIPLIER = 48271        # the MINSTD multiplier
MIX_ROUNDS = 3


def _step(state: Column, addend: Column | None = None) -> Column:
    nxt = state * F.lit(MULTIPLIER)
    if addend is not None:
        nxt = nxt + F.pmod(addend.cast("bigint"), F.lit(MODULUS))
    return F.pmod(nxt, F.lit(MODULUS))


def lehmer_hash(seed: int, *parts) -> Column:
    """A value in [0, 2^31 - 1) fixed by ``seed`` and the given columns."""
    state = F.pmod(F.lit(seed).cast("bigint"), F.lit(MODULUS))
    for part in parts:
        state = _step(state, F.col(part) if isinstance(part, str) else part)
    for _ in range(MIX_ROUNDS):
        state = _step(state)
    return state


def uniform_int(seed: int, low: int, high: int, *parts) -> Column:
    """A repeatable integer in ``[low, high]`` for the row identified by ``parts``."""
    span = high - low + 1
    return (F.pmod(lehmer_hash(seed, *parts), F.lit(span)) + F.lit(low)).cast("int")


def lehmer_sql(seed: int, *parts: str) -> str:
    """The same function as SQL text, for checking a job with another engine."""
    m = f"CAST({MODULUS} AS BIGINT)"
    state = f"((CAST({seed} AS BIGINT) % {m}) + {m}) % {m}"
    for part in parts:
        state = f"(({state}) * {MULTIPLIER} + (((CAST({part} AS BIGINT)) % {m}) + {m}) % {m}) % {m}"
    for _ in range(MIX_ROUNDS):
        state = f"(({state}) * {MULTIPLIER}) % {m}"
    return state


def uniform_int_sql(seed: int, low: int, high: int, *parts: str) -> str:
    return f"CAST((({lehmer_sql(seed, *parts)}) % {high - low + 1}) + {low} AS INTEGER)"
