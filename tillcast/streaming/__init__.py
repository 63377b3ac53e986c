"""Structured Streaming jobs that update tables as purchase files arrive."""
