"""Structured Streaming jobs that keep raw, serving and curated tables current."""
