"""Structured Streaming jobs over the topic and the request log.

Each job takes a streaming DataFrame, its sinks and a checkpoint directory, and returns the running queries.
With ``every`` set to a trigger interval such as ``"5 seconds"``, it runs until stopped; otherwise it processes
the available data and stops.
"""
