"""File-based Structured Streaming: sources, exactly-once sinks, and replay of stored data."""
