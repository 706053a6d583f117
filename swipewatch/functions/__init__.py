"""Column expressions for numeric, timestamp, geospatial and JSON values. All run natively in the JVM."""
