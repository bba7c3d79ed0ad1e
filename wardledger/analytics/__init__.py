"""Management reports on revenue, approvals, patients, the pharmacy and daily operations."""
