"""Sources and sinks: delivered CSV, table writes, merges, exports and JDBC."""
