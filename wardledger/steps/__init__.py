"""Standalone report steps that run over full tables, for tracing a figure back to its business rule."""
