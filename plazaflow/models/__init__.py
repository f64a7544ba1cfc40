"""Spark MLlib models trained on plaza fact data."""
