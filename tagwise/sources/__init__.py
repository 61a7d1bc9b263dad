"""Readers: table scans, message decoding, JSON lines, CSV dumps, JDBC."""
