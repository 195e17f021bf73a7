"""Readers and writers for CSV exports, the message topic, the store, JSON records and keyed report tables."""
