"""Idempotent writers for tables, review files and the CRM."""
