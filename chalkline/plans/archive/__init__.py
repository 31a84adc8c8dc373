"""Jobs that compute records, form metrics and audits from the archive of past seasons."""
