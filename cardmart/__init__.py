"""A bronze, silver and gold warehouse for card transactions, with audits, reports and fraud analytics."""

__version__ = "0.1.0"
