"""Validation and parsing of raw order export lines.

A line is valid when each checked field has an accepted form; the first failing field, in
the order id, customer_id, purchase_ts, usd_price, names the reason for rejecting it.
Regular expressions are anchored with ``\\z`` so a trailing newline never passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.sources import schema as S

DIGITS = r"^[0-9]+\z"
# 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SSZ', hours 00-23, minutes and seconds 00-59.
TIMESTAMP_FORMS = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z",
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])Z\z",
)
# Unsigned digits with an optional point followed by one or two decimals.
PRICE = r"^[0-9]+(\.[0-9]{1,2})?\z"

REASONS = ("bad_id", "bad_customer_id", "bad_purchase_ts", "bad_usd_price")


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def parse_order_id(c: Column) -> Column:
    t = F.trim(c)
    value = t.try_cast("bigint")
    return F.when(t.rlike(DIGITS) & (value > 0), value)


def parse_customer_id(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))


def parse_utc_timestamp(c: Column) -> Column:
    """Parse either accepted form as a UTC instant; null for any other text or a non-date."""
    out = None
    for form in TIMESTAMP_FORMS:
        parts = [F.regexp_extract(c, form, i).cast("int") for i in range(1, 7)]
        ts = F.try_make_timestamp(*parts, F.lit("UTC"))
        branch = F.when(c.rlike(form), ts)
        out = branch if out is None else F.coalesce(out, branch)
    return out


def parse_price(c: Column) -> Column:
    return F.when(c.rlike(PRICE), c.try_cast(S.MONEY))


def check_export_lines(lines: DataFrame) -> DataFrame:
    """Every export line with its parsed fields and ``reason`` (null when valid)."""
    oid = parse_order_id(F.col("id"))
    cust = parse_customer_id(F.col("customer_id"))
    ts = parse_utc_timestamp(F.col("purchase_ts"))
    price = parse_price(F.col("usd_price"))
    id_ok = oid.isNotNull()
    cust_ok = _blank(F.col("customer_id")) | cust.isNotNull()
    ts_ok = ts.isNotNull()
    price_ok = _blank(F.col("usd_price")) | price.isNotNull()
    reason = (
        F.when(~id_ok, F.lit(REASONS[0]))
        .when(~cust_ok, F.lit(REASONS[1]))
        .when(~ts_ok, F.lit(REASONS[2]))
        .when(~price_ok, F.lit(REASONS[3]))
    )
    return lines.select(
        "line_no",
        "source_file",
        oid.alias("id"),
        cust.alias("customer_id"),
        ts.alias("purchase_ts"),
        F.col("product_id"),
        F.col("product_name"),
        F.col("currency"),
        price.alias("usd_price"),
        F.col("purchase_platform"),
        reason.alias("reason"),
    )


def rejected(checked: DataFrame) -> DataFrame:
    """Quarantine rows: ``line_no, source_file, reason`` of the invalid lines."""
    return checked.where(F.col("reason").isNotNull()).select("line_no", "source_file", "reason")


def valid_orders(checked: DataFrame) -> DataFrame:
    """Valid lines parsed to the orders schema, with their ``line_no``."""
    cols = [f.name for f in S.ORDERS.fields]
    return checked.where(F.col("reason").isNull()).select("line_no", *cols)
