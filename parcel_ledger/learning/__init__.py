"""Models fitted to invoice lines: rates, classifiers, clusters, forecasts and anomaly scores."""
