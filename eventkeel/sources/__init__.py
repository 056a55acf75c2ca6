"""Inputs (raw tables, topic streams) and the event store."""
