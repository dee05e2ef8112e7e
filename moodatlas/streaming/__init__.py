"""Structured Streaming jobs that update tables as files arrive in an inbox directory."""
