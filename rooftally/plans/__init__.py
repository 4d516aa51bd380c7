"""Rerunnable batch jobs that compose operators and write their results to an output directory."""
