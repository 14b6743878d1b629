"""Input readers with declared schemas, and output sinks for jobs."""
