"""Sources and sinks: declared source tables, table writes, the landing zone."""
