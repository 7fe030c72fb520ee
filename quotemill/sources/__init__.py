"""Readers and parsers that convert stored tables, vendor responses, CSV files and tick messages into typed rows."""
