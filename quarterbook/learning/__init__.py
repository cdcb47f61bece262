"""Models trained on the ledger: code imputation, forecasting, clustering and anomaly detection."""
