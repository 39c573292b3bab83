"""Sources and sinks: feed tables, message-log topics, replay folders, status tables."""
