"""Reports that feed the executive, customer, card, fraud, merchant and governance dashboards."""
