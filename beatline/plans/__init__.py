"""Runnable jobs: each reads a data folder and returns or stores its result."""
