"""Streaming and incremental jobs: sensor exports arriving over time."""
