"""Readers for tables, landing files, user directory pages and caller-supplied SQL."""
