"""Reusable DataFrame operators: windows, ordered sequence matching, bursts, sessions, sketches."""
