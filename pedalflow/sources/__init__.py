"""Sources and sinks: stored tables, trip archives and uniform trip files."""
