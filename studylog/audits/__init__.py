"""Data quality checks for build inputs and outputs."""
