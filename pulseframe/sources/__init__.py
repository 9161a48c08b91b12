"""Readers for landed feeds: tables, CSV drops, catalogue responses and pages."""
