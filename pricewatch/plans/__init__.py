"""Whole jobs composed from operators: ingest, loader and monitor."""
