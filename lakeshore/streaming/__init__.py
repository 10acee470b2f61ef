"""Structured Streaming jobs: update batches merged as they arrive, windowed change counts, live skew reports."""
