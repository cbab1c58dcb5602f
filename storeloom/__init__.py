"""storeloom: a retail data warehouse built on Spark DataFrames.

Raw extracts of a multi-channel retailer (web shop, store tills, payment
gateway, courier, stock ledger, returns, a classifieds site and a
clickstream) are loaded into a bronze layer, standardised and repaired in a
silver layer without deleting rows, modelled as a star schema (gold) and
summarised by KPI queries that keep confirmed figures apart from estimates.

Every transform is a ``DataFrame -> DataFrame`` function so that Catalyst
plans a whole query from source scan to KPI at once.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
