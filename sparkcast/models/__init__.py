"""Models: closed-form autoregressions, per-group fitting, NumPy network kernels with
data-parallel training, and MLlib trees."""
