"""Readers and writers: message topics, chat-item files, the chat log and tables."""
