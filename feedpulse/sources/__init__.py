"""Data sources and sinks: dumps, topics, tables and document collections."""
