"""Classifiers trained on blocks: single models, per-block models, and experiments that compare them."""
