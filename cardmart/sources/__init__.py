"""Readers for source extracts, databases, the CSV landing area and partner deliveries."""
