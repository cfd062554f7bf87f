"""Workflows that wire sources, operators and sinks together."""
