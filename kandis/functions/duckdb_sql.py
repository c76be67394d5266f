"""SQL text for DuckDB cross-checks of the Spark jobs.

Each job that can be stated in SQL carries a DuckDB query next to it; the tests run
both over the same tables and compare the results.  DuckDB divides decimals as
doubles and rounds doubles on their binary value, so exact half-up means and ratios
are spelled out here in 128-bit integer arithmetic on micro-units.
"""

from __future__ import annotations

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Sales rows repeated under one id are full copies, so DISTINCT keeps one of each.
UNIQUE_SALES = "(SELECT DISTINCT * FROM sales_history)"


def fold(expr: str) -> str:
    """Fold A-Z only."""
    return f"translate({expr}, '{_UPPER}', '{_LOWER}')"


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def match(expr: str, phrase: str) -> str:
    """LIKE '%phrase%' after folding A-Z on both sides; DuckDB has no default escape."""
    return f"({fold(expr)} LIKE '%' || {fold(quote(phrase))} || '%')"


def match_expr(expr: str, phrase_expr: str) -> str:
    return f"({fold(expr)} LIKE '%' || {fold(phrase_expr)} || '%')"


def dec(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(24,6))"


def hu(expr: str, digits: int) -> str:
    """Round an exact decimal half away from zero and return a double."""
    return f"CAST(round({expr}, {digits}) AS DOUBLE)"


def sum_hu(expr: str, digits: int) -> str:
    return hu(f"sum({dec(expr)})", digits)


def _micro(expr: str) -> str:
    return f"CAST(({expr}) * 1000000 AS HUGEINT)"


def ratio_key(num: str, den: str, digits: int = 15) -> str:
    """Exact ``num / den`` scaled by 10**digits as a HUGEINT, for ordering ties exactly."""
    a = _micro(num)
    b = f"NULLIF({_micro(den)}, 0)"
    return f"(sign({a}) * sign({b}) * ((2 * abs({a}) * {10**digits} + abs({b})) // (2 * abs({b}))))"


def ratio_hu(num: str, den: str, digits: int) -> str:
    """Exact ``num / den`` rounded half away from zero; NULL when den is 0.

    ``num`` and ``den`` must be exact decimals with at most six decimals.
    """
    a = _micro(num)
    b = f"NULLIF({_micro(den)}, 0)"
    scale = 10**digits
    q = (
        f"(sign({a}) * sign({b}) * ((2 * abs({a}) * {scale} + abs({b})) // (2 * abs({b}))))"
    )
    return f"CAST({q} AS DOUBLE) / {scale}"


def mean_hu(expr: str, digits: int) -> str:
    """Aggregate: exact mean of the non-null values rounded half away from zero."""
    return ratio_hu(f"sum({dec(expr)})", f"CAST(count({expr}) AS DECIMAL(24,6))", digits)


def hex_id(expr: str) -> str:
    """Eight upper-case hex digits from an integer key; the same bijection as
    :func:`kandis.functions.ids.hex_id`."""
    x = f"(CAST({expr} AS BIGINT) % 4294967296 + 4294967296) % 4294967296"
    x = f"(({x}) * 73244475) & 4294967295"
    x = f"xor({x}, ({x}) >> 16)"
    x = f"(({x}) * 739982445) & 4294967295"
    x = f"xor({x}, ({x}) >> 13)"
    return f"lpad(upper(hex({x})), 8, '0')"
