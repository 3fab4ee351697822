"""Data sources and sinks: input files, catalog tables, file stores and models."""
