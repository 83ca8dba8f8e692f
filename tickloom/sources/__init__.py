"""Tick table readers and storage for features, models and streaming output."""
