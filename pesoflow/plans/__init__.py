"""Composite runs and the per-job entry points that read a folder of landed tables."""
