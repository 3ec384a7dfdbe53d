"""Pieces of DuckDB SQL shared by the reference queries next to each model.

DuckDB divides decimals as doubles, so ratios in the reference SQL are
rounded from integers: ``q = sign(n*d) * ((2|n|10^s + |d|) // (2|d|))`` is the
quotient ``n/d`` rounded half away from zero to ``s`` places, scaled by 10^s.
"""

from __future__ import annotations


def cents(x: str) -> str:
    """Integer hundredths of a 2-place decimal expression."""
    return f"CAST(ROUND(({x}) * 100) AS HUGEINT)"


def rdiv(n: str, d: str, s: int) -> str:
    """Integers ``n / d`` rounded half away from zero to ``s`` places, as DECIMAL(38, s)."""
    num, den = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    q = f"(sign({num}) * sign({den}) * ((2 * abs({num}) * {10 ** s} + abs({den})) // (2 * abs({den}))))"
    if s == 0:
        return f"CAST({q} AS DECIMAL(38,0))"
    return f"(CAST({q} AS DECIMAL(38,0)) * CAST('{1 / 10 ** s:.{s}f}' AS DECIMAL(18,{s})))"


def title_case(x: str) -> str:
    """Lower-case, then upper-case each letter at the start or after white
    space or ASCII punctuation other than the apostrophe."""
    s = f"lower({x})"
    ch = f"substr({s}, i, 1)"
    prev = f"substr({s}, i - 1, 1)"
    starts = f"(i = 1 OR (regexp_matches({prev}, '[[:space:][:punct:]]') AND {prev} <> ''''))"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({s}) + 1), "
        f"lambda i: CASE WHEN {starts} THEN upper({ch}) ELSE {ch} END), '') END"
    )


def trim_spaces(x: str) -> str:
    return f"trim({x}, ' ')"
