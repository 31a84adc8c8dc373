"""Fantasy scoring, roster reconciliation and the draft board."""
