"""Wiring of the operators into queries and batch jobs over a folder of raw exports."""
