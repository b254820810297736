"""Sources and sinks: raw input tables, stored tables, archives, topics and JDBC."""
