"""Typed reads of the engine's input and state tables."""
