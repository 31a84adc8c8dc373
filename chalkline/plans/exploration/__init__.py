"""Summary tables for the season charts."""
