"""Data sources and sinks: input tables, detector XML files and the store."""
