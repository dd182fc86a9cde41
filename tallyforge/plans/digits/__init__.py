"""Handwritten digits: validation, augmentation and neural networks."""
