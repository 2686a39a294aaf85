"""ledgerlens: sales analytics on Spark.

Customer RFM segmentation, revenue rankings, shipping delays and revenue
concentration risk over accounts, products, order headers and order lines,
expressed as DataFrame operators that Catalyst plans and the cluster runs.
"""

from ledgerlens.model import SalesTables, read_table

__all__ = ["SalesTables", "read_table"]
__version__ = "0.1.0"
