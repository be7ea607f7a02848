"""Sources and sinks: landing tables, version selection, file folders, writers."""
