"""Scans of the landed input tables, each with an explicit schema."""
