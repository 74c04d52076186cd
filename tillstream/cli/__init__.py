"""The ``tillstream`` CLI: run any job with options for its sources, outputs and checkpoint."""
