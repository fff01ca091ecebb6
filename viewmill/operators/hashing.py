"""Standard MurmurHash3 (x86, 32-bit, seed 0) for string columns, using Spark codegen.

Services outside Spark must be able to compute the same hashes. Spark's ``hash`` uses the same
block function, but with seed 42 and non-standard handling of the one to three tail bytes. Both
differences can be corrected for, which keeps the loop over the bytes in the JVM:

* ``hash(a, b)`` uses the hash of ``a`` as the seed for ``b``, so we pick an ``a`` that hashes to 0.
* Padding with one to four zero bytes turns the tail into a full block. Spark applies more steps to
  that block than the standard applies to a tail, but they are invertible and are undone here.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, octet_length, struct

from viewmill.operators.columns import named

# MurmurHash3 constants: the finalizer (fmix32) multipliers and the per-block multiplier and addend.
_FIRST_MIX, _SECOND_MIX = 0x85EBCA6B, 0xC2B2AE35
_BLOCK_FACTOR, _BLOCK_ADDEND = 5, 0xE6546B64

_HASHES_TO_ZERO = -1693959553
_WORD = 2**32


def _mod_multiply_sql(expr: str, factor: int) -> str:
    """Build SQL for multiplication modulo 2**32, using a signed factor to avoid long overflow."""
    signed_factor = (factor + _WORD // 2) % _WORD - _WORD // 2
    return f"(({expr}) * {signed_factor}) & {_WORD - 1}"


def _mod_divide_sql(expr: str, factor: int) -> str:
    return _mod_multiply_sql(expr, pow(factor, -1, _WORD))


# Each step updates the hash state {h}, which starts as the {n} input bytes.
_HASH_STEPS = (
    # Hash the padded bytes.
    f"hash({_HASHES_TO_ZERO}, rpad({{h}}, ({{n}} | 3) + 1, X'00')) & {_WORD - 1}",
    # Undo the finalizer, the padded length XOR, and the last block's add, multiply and rotate.
    _mod_divide_sql("{h} ^ ({h} >> 16)", _SECOND_MIX),
    _mod_divide_sql("{h} ^ ({h} >> 13) ^ ({h} >> 26)", _FIRST_MIX),
    _mod_divide_sql(
        f"({{h}} ^ ({{h}} >> 16) ^ (({{n}} | 3) + 1)) - {_BLOCK_ADDEND}", _BLOCK_FACTOR
    ),
    f"((({{h}} >> 13) | ({{h}} << 19)) & {_WORD - 1}) ^ {{n}}",
    # Reapply the finalizer with the unpadded length.
    _mod_multiply_sql("{h} ^ ({h} >> 16)", _FIRST_MIX),
    _mod_multiply_sql("{h} ^ ({h} >> 13)", _SECOND_MIX),
    "{h} ^ ({h} >> 16)",
)


def with_hashes(frame: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Add unsigned hashes of UTF-8 strings; ``sources`` maps output columns to input columns.

    Null inputs produce null hashes.
    """
    if not sources:
        return frame
    temp_columns = [
        (f"_state_{index}", f"_length_{index}") for index in range(len(sources))
    ]
    initial_values = {}
    for (state, length), source in zip(temp_columns, sources.values()):
        initial_values[state] = named(source).cast("string").cast("binary")
        initial_values[length] = octet_length(initial_values[state])

    # Use one projection per step: each step references its input several times, so a single
    # expression would grow exponentially. The final generator blocks predicate pushdown, which
    # would otherwise inline the steps into downstream filters.
    hashed = frame.withColumns(initial_values)
    for step in _HASH_STEPS:
        hashed = hashed.withColumns(
            {h: F.expr(step.format(h=h, n=n)) for h, n in temp_columns}
        )
    hashes = struct(
        *(col(state).alias(name) for (state, _), name in zip(temp_columns, sources))
    )
    return hashed.select(*map(named, frame.columns), inline(array(hashes)))
