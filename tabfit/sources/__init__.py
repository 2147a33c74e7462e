"""Readers and parsers: declared table schemas, CSV, LIBSVM text, request lines, text tables."""
