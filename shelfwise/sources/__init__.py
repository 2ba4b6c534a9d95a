"""Readers for the raw input tables and for CSV folders."""
