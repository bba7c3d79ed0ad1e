"""Output sinks: atomically loaded tables and file exports for spreadsheets."""
