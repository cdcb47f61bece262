"""Data quality checks for the ledger's columns, codes, files and control totals."""
