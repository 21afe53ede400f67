"""``DataFrame -> DataFrame`` operators over raw, serving and curated tables."""
