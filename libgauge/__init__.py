"""Software library metrics on Apache Spark: repository activity, package downloads and a combined data mart."""

__version__ = "0.1.0"
