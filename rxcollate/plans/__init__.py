"""End-to-end batch jobs that write their results: build, export, refresh."""
