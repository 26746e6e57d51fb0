"""Training and inference for random forests, Gaussian mixtures and custom Python models."""
