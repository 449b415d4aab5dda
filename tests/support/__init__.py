"""Shared test inputs, brute-force reference implementations and assertions."""
