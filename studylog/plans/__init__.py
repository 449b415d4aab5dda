"""End-to-end batch jobs that build, update, move and inspect a release."""
