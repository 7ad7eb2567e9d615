"""Declared schemas of the library's tables, typed reads and single-write sinks."""
