"""Sinks for tables, files, topics and external stores that tolerate batch replays."""
