"""barnacle: a Spark-native daily-quote warehouse.

Raw quote documents (JSON responses of a daily price service, landed as rows
of a table) become typed daily bars, a star schema of company and date
dimensions around a price fact table, reports, dashboard datasets and CSV
exports.  Every job is a DataFrame plan; nothing is collected to the driver
except bounded metadata such as bucket boundaries.
"""

__all__ = ["jobs"]
