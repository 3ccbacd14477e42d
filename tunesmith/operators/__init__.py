"""Reusable DataFrame operators: survivors, upserts, ids, top-k, checks, timelines, graphs, sketches."""
