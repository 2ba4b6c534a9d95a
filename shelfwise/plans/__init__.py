"""Composition of the operators into the project's tables and jobs."""
