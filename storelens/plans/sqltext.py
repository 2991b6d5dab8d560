"""SQL fragments shared by the DuckDB statements that restate the reports."""


def utc_date(col: str) -> str:
    """UTC calendar date of a TIMESTAMPTZ column."""
    return f"CAST(({col}) AT TIME ZONE 'UTC' AS DATE)"


def utc_year(col: str) -> str:
    return f"year(({col}) AT TIME ZONE 'UTC')"


def round_ratio(num: str, den: str, places: int) -> str:
    """``num / den`` of whole numbers, rounded half away from zero, as a DOUBLE."""
    p = 10**places
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) * {p} + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {p} END)"
    )


def money_mean(col: str, places: int = 2) -> str:
    """Mean of a DECIMAL(18,2) money column, rounded exactly."""
    return round_ratio(f"sum(CAST({col} * 100 AS HUGEINT))", f"count({col}) * 100", places)


def int_mean(col: str, places: int) -> str:
    return round_ratio(f"sum({col})", f"count({col})", places)


def plain_mean(col: str) -> str:
    """Unrounded mean as a DOUBLE from the exact sum and the count."""
    return f"(CAST(sum({col}) AS DOUBLE) / nullif(count({col}), 0))"


def days(start: str, end: str) -> str:
    return f"datediff('day', {utc_date(start)}, {utc_date(end)})"


REGION_JOIN = """
LEFT JOIN accounts a ON o.customer_id = a.id
LEFT JOIN geo_lookup g ON a.country_code = g.country"""
