"""Structured Streaming jobs: default rates and delivery loads kept current as data arrives."""
