"""Building blocks for the DuckDB reference SQL that the test-suite runs beside each Spark query.

DuckDB divides and averages decimals as doubles, which does not round the way
the warehouse does. These helpers spell an exactly rounded quotient with
integer arithmetic instead: for integers ``a`` and ``b``,
``round(a / b, s)`` half away from zero is
``sign(a * b) * floor((2 * |a| * 10^s + |b|) / (2 * |b|)) / 10^s``.
"""

from __future__ import annotations


def exact_round_div(a: str, b: str, scale: int) -> str:
    """SQL for round(a / b, scale) half away from zero, as DECIMAL(38, scale); a and b integer SQL expressions."""
    m = 10**scale
    a_ = f"CAST(({a}) AS HUGEINT)"
    b_ = f"CAST(({b}) AS HUGEINT)"
    magnitude = f"((2 * abs({a_}) * {m} + abs({b_})) // (2 * abs({b_})))"
    signed = f"(CASE WHEN ({a_} < 0) <> ({b_} < 0) AND {a_} <> 0 THEN -{magnitude} ELSE {magnitude} END)"
    step = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    value = f"CAST({signed} AS DECIMAL(36,0)) * CAST({step} AS DECIMAL({max(scale, 1)},{scale}))"
    return f"CAST(CASE WHEN {b_} = 0 THEN NULL ELSE {value} END AS DECIMAL(38,{scale}))"


def exact_mean(column: str, column_scale: int, scale: int) -> str:
    """SQL for the mean of the non-NULL values of a decimal (or integer) column, rounded half away from zero."""
    m = 10**column_scale
    return exact_round_div(f"SUM({column}) * {m}", f"COUNT({column}) * {m}", scale)


def exact_percent(part: str, whole: str, scale: int = 2) -> str:
    """SQL for round(part * 100 / whole, scale) of two integer expressions."""
    return exact_round_div(f"({part}) * 100", whole, scale)


def exact_elapsed(start: str, end: str, unit_seconds: int) -> str:
    """SQL for the wall-clock difference of two timestamps in ``unit_seconds`` units, 2 places, as DECIMAL(12,2)."""
    micros = f"(epoch_us({end}) - epoch_us({start}))"
    return f"CAST({exact_round_div(micros, str(unit_seconds * 1_000_000), 2)} AS DECIMAL(12,2))"


def with_layers(layers: list[tuple[str, str]], body: str) -> str:
    """Prefix ``body`` with the layer definitions as CTEs; a body that starts with WITH is merged in."""
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in layers)
    text = body.strip()
    if text[:4].upper() == "WITH":
        return f"WITH {ctes},\n{text[4:].lstrip()}"
    return f"WITH {ctes}\n{text}"
