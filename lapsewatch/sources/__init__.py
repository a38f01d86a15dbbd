"""Sources and sinks: declared schemas, table scans, landings and writes."""
