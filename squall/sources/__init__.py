"""Sources and sinks: message topics, stored tables and the predictions table."""
