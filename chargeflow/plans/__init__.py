"""Whole-run plans: composing operators into a billing run, its store and its jobs."""
