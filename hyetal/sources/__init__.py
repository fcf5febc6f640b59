"""Data sources and sinks: files, databases, the weather service and the warehouse."""
