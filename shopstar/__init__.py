"""shopstar: a Spark-native warehouse and analytics library for marketplace order data.

Raw order, item, payment, review, customer, product and seller tables are cleaned into an
item-level master table, loaded insert-only into a star schema (four dimensions and an
order-item fact), and reported on: revenue trends, category and seller rankings, delivery
and review reports, RFM customer segments, gold tables and data-quality audits.

Every job is a function that takes and returns Spark DataFrames; nothing is collected to the
driver except bounded metadata (row counts of a fixed set of tables, range boundaries).
"""

__version__ = "0.1.0"
