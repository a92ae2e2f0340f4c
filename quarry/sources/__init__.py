"""Sources and sinks: landing archives, delimited text, layer tables, JDBC."""
