"""Readers and writers for input tables, stored tables, landed files, CSV history and weather JSON."""
