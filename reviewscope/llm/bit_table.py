"""A set of 64-bit hashes in a table of fixed size, to skip rows before a shuffle.

The table has 2^26 bits, 8 MB, whatever the set. A value of the set always has its bit; a
foreign value may have one too, so an exact join has to follow. With very many values
the table skips fewer rows, and results stay the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

_BITS = 26


def bit_table(values: DataFrame, column: str) -> np.ndarray:
    """The table of a column of long hashes, brought together by Spark in 32-bit words."""
    bit = F.shiftrightunsigned(column, 64 - _BITS)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(31)).cast("int"))
    words = values.groupBy(F.shiftright(bit, 5).alias("word")).agg(F.bit_or(mask).alias("bits")).toPandas()
    table = np.zeros(1 << (_BITS - 5), dtype="<u4")
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype("<u4")
    return table.view(np.uint8)


def has_bit(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which unsigned hashes may be in the set."""
    bit = values >> np.uint64(64 - _BITS)
    return (table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def may_be_in(values: DataFrame, column: str, own: Column | str) -> Column:
    """Whether ``own``, a long that is never null, may be in ``column`` of ``values``."""
    table = values.sparkSession.sparkContext.broadcast(bit_table(values, column))

    @arrow_udf(BooleanType())
    def found(keys: pa.Array) -> pa.Array:
        return pa.array(has_bit(table.value, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return found(own)
