"""Column expressions: arrays, images, JSON wire formats, likelihoods and metrics."""
