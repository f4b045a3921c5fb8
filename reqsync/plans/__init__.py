"""Batch jobs for the fetch, prepare, publish and load steps, and related reports."""
