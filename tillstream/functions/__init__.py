"""Column expressions: payload codecs and event-time arithmetic."""
