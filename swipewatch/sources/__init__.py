"""Sources and sinks: input tables, topics, output tables and the shared work folder."""
