"""Data quality checks, anomaly monitors and audits for the ledger and its feeds."""
