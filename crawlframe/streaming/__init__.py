"""Structured Streaming jobs over arriving queue messages, results and crawl pages."""
