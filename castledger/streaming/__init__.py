"""Streaming jobs. Each checkpoints its progress, and none drops late-arriving messages."""
