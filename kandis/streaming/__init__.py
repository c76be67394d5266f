"""Structured Streaming jobs over readings, agent activity and workflow events."""
