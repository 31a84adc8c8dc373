"""Ingestion of CSV files uploaded by leagues."""
