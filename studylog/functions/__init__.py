"""Reusable column expressions that define study log concepts in one place."""
