"""Long-running jobs. Each connects operators to its sinks and starts a named query."""
