"""Readers and writers for input tables, CSV exports, persisted results and incrementally loaded tables."""
