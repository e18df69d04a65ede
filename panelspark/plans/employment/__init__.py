"""Formal employment data from annual employer filings."""
