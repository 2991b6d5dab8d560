"""Business rules as data: brand labels and product-name cleaning.

The analysts define brands in two ways, and both stay in use: one finds a brand anywhere in
the lower-cased name, the other matches case-sensitive name prefixes.  Rules are ordered
lists of (label, LIKE patterns); the first rule with a matching pattern wins and a null or
unmatched name gets the default label.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Sequence[tuple[str, Sequence[str]]]

# Brands found case-insensitively, matched against lower(product_name); order matters.
BRANDS_ANY_CASE: Rules = (
    ("Apple", ("apple%", "macbook air laptop")),
    ("ThinkPad", ("%thinkpad%",)),
    ("Samsung", ("%samsung%",)),
    ("Bose", ("%bose%",)),
)
BRANDS_ANY_CASE_DEFAULT = "unknown"

# Brands by case-sensitive name prefix; 'bose' is lower case on purpose.
BRANDS_BY_PREFIX: Rules = (
    ("Apple", ("Apple%", "Macbook%")),
    ("Samsung", ("Samsung%",)),
    ("ThinkPad", ("ThinkPad%",)),
    ("Bose", ("bose%",)),
)
BRANDS_BY_PREFIX_DEFAULT = "Unknown"

# The monitor name written with two literal double quotes, mapped to its clean spelling.
PRODUCT_CLEANING: Mapping[str, str] = {'27in"" 4k gaming monitor': "27in 4K gaming monitor"}
# The same merge into the lower-case 4k spelling.
PRODUCT_CLEANING_4K: Mapping[str, str] = {'27in"" 4k gaming monitor': "27in 4k gaming monitor"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_any(col, patterns: Sequence[str]) -> Column:
    """True when ``col`` matches any of the LIKE ``patterns`` (null for a null value)."""
    c = _col(col)
    out = None
    for p in patterns:
        m = c.like(p)
        out = m if out is None else (out | m)
    return out


def classify(col, rules: Rules, default: str, ignore_case: bool = False) -> Column:
    """Label each value by the first rule with a matching pattern, else ``default``."""
    c = F.lower(_col(col)) if ignore_case else _col(col)
    out = None
    for label, patterns in rules:
        cond = like_any(c, patterns)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def recode(col, mapping: Mapping[str, str], fill: str | None = None) -> Column:
    """Replace exact values by ``mapping``; other values pass through; nulls get ``fill``."""
    c = _col(col)
    out = c
    if mapping:
        expr = None
        for old, new in mapping.items():
            cond = c == F.lit(old)
            expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
        out = expr.otherwise(c)
    return F.coalesce(out, F.lit(fill)) if fill is not None else out


def brand_any_case(name="product_name") -> Column:
    return classify(name, BRANDS_ANY_CASE, BRANDS_ANY_CASE_DEFAULT, ignore_case=True)


def brand_by_prefix(name="product_name") -> Column:
    return classify(name, BRANDS_BY_PREFIX, BRANDS_BY_PREFIX_DEFAULT)
