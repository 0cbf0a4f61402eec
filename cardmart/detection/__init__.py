"""Fraud detection rules and graph analyses that flag suspicious transactions, cards and merchants."""
