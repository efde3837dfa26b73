"""Warehouse stock and order analytics on Spark.

The package turns a log of inventory events (stock counts, orders, allocations,
backorders and adjustments) into the metric tables an operations team watches:
stock-outs, backorders, stock accuracy, allocation success and allocation lag.
It also archives event streams, replays orders against stock, and answers the
dashboard's headline questions. Every operator is a plain ``DataFrame ->
DataFrame`` function so that Catalyst can plan whole pipelines end to end.
"""

__version__ = "0.1.0"
