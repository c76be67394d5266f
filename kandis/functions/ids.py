"""Stable record numbers for outgoing documents (purchase orders, production runs).

Each number is eight upper-case hex digits derived from the record's key by a
fixed bijection of the 32-bit integers: the same key always gives the same number,
so a retried task writes the same record, and two keys below 2**32 never share one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = 0xFFFFFFFF
# Odd multipliers below 2**31, so every product of a 32-bit value stays inside a
# signed 64-bit integer and each multiplication is invertible modulo 2**32.
_MULT_A = 0x45D9F3B
_MULT_B = 0x2C1B3C6D


def _mix(x: Column) -> Column:
    x = (x * F.lit(_MULT_A)).bitwiseAND(F.lit(_MASK))
    x = x.bitwiseXOR(F.shiftright(x, 16))
    x = (x * F.lit(_MULT_B)).bitwiseAND(F.lit(_MASK))
    x = x.bitwiseXOR(F.shiftright(x, 13))
    return x


def hex_id(key: Column) -> Column:
    """Eight upper-case hex digits for an integer key (taken modulo 2**32)."""
    x = F.pmod(key.cast("long"), F.lit(1 << 32))
    return F.lpad(F.upper(F.hex(_mix(x))), 8, "0")
