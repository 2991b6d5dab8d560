"""storelens: order, fulfilment, refund and loyalty analytics for an online shop, on Spark.

The library reads the shop's order tables (orders, accounts, a country-to-region lookup and
the order status snapshot), and builds every report as a lazy Spark DataFrame from built-in
functions, so that Catalyst prunes columns, pushes filters into the Parquet scan and plans
the shuffles.  Ingestion jobs validate raw order exports, merge the milestone event feed,
and keep their progress in checkpoints so they can be rerun after a stop.

Layout:
    sources/    typed readers for the tables and the raw feeds
    functions/  column expressions: UTC dates, periods, exact rounding, brand rules
    operators/  reusable DataFrame operators: metrics, ranking, lifecycle, merges
    plans/      the reports and batch jobs, one function per report
    streaming/  Structured Streaming versions of the feed jobs
"""

from storelens.sources.store import Store, load_store

__all__ = ["Store", "load_store"]
