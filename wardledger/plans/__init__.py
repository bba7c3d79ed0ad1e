"""Revenue, payment approval and follow-up reports, and their underlying ledgers."""
