"""Shared streaming utilities: triggers, checkpoints, sinks and watermarks."""
