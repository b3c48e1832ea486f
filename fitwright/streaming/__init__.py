"""Streaming jobs that apply and update models as records arrive, with checkpoint recovery."""
