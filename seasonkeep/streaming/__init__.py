"""Structured Streaming jobs that keep warehouse tables current as nightly loads arrive."""
