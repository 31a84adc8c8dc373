"""Validation and grading of pick sheets for pick'em pools."""
