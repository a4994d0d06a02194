"""Structured Streaming jobs over the comment topic and landed chat-item files."""
