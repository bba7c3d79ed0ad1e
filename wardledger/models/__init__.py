"""Models trained on historical hospital data to prioritize calls, reviews and approvals."""
