"""Data quality audits that find missing or double-counted delivery and the inputs that cause it."""
