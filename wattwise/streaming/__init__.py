"""Structured Streaming jobs over landed meter and weather files."""
