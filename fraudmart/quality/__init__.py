"""Data quality jobs: database-style constraint checks and reconciliation of the shop's financial records."""
