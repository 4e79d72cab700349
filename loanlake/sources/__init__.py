"""Sources and sinks: declared-schema readers and partitioned table writers."""
