"""PySpark jobs for retail sales, partitioned sales tables and multi-branch account ledgers."""

__version__ = "0.1.0"
