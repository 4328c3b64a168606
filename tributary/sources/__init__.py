"""Readers for landed files, the catalog and the fixtures HTTP API."""
