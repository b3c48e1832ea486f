"""Reusable, dataset-agnostic DataFrame transformations and models."""
