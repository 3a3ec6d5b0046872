"""Storage layer: folders of Parquet tables and scratch storage shared by all executors."""
