"""Reusable DataFrame building blocks shared by several jobs."""
