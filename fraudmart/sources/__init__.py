"""Data sources and sinks: the shop's export, CSV files and SQL databases."""
