"""Run operators as Structured Streaming queries that can be stopped, restarted and run to completion."""
