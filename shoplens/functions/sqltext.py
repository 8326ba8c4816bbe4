"""SQL text for the exact rates and means, used by the reference SQL kept beside each report.

The reference SQL states each result in plain join-then-aggregate form for an independent SQL
engine (DuckDB in the tests), with the same exact integer rounding as the Spark expressions.
"""

from __future__ import annotations


def sql_round_div(num: str, den: str) -> str:
    """Integral ``num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"((2 * abs(CAST({num} AS HUGEINT)) + abs({den})) // (2 * abs(CAST({den} AS HUGEINT)))) END)"
    )


def sql_pct(num: str, den: str) -> str:
    return f"CAST(CAST({sql_round_div(f'10000 * CAST({num} AS HUGEINT)', den)} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))"


def sql_cents(amount: str) -> str:
    return f"CAST(({amount}) * 100 AS HUGEINT)"


def sql_mean(total: str, n: str) -> str:
    return f"CAST(CAST({sql_round_div(sql_cents(total), n)} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))"


def sql_ratio_pct(num_amount: str, den_amount: str) -> str:
    return sql_pct(sql_cents(num_amount), sql_cents(den_amount))


def sql_date_key(ts: str) -> str:
    return f"CAST(year({ts}) * 10000 + month({ts}) * 100 + day({ts}) AS INTEGER)"
