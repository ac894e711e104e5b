"""Stored layers, the warehouse build, and jobs that run from a folder of raw tables."""
