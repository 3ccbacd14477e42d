"""Streaming jobs: windowed counts, lake fact appends and keyed upserts from landing folders."""
