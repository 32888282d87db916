"""Readers of the delivered tables, catalogue-page extraction and file sinks."""
