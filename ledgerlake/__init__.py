"""ledgerlake: accounts-payable document analytics on Apache Spark.

Invoices, purchase orders and receipts arrive as files. They are registered,
parsed, their fields extracted, their arithmetic validated, and the valid ones
published as curated tables (monthly vendor spend, invoice-to-PO
reconciliation and more). Every transformation is a ``DataFrame -> DataFrame``
function built from Spark's own operators, usable on batch and streaming
DataFrames alike.
"""

__version__ = "0.1.0"
