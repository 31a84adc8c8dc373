"""Forecast winners and scores from the archive and results sheets."""
