"""Relational operators over readings, alerts, points and topic records."""
