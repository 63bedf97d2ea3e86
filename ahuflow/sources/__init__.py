"""Readers and writers: typed tables, logger exports, run CSV, range and model stores."""
