"""Ingest raw scanner files and archives into regional, combined, cleaned and profiled tables."""
