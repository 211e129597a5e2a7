"""Run jobs and stateful operators on Structured Streaming."""
