"""Jobs that load and maintain stored tables: report runs, extracts, month close and merges."""
