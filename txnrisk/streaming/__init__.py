"""Structured Streaming jobs. Each returns a configured `DataStreamWriter`; the caller sets the trigger."""
