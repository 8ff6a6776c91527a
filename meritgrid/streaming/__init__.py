"""Streaming jobs: monthly demand and renewables kept current as readings arrive."""
