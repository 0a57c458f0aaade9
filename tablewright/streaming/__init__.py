"""Structured Streaming jobs over the service-call feed and its raw export files."""
