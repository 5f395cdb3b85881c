"""Sources and sinks: tables, text files, JSON, JDBC and the message bus."""
