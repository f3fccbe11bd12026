"""tessera: private aggregate analytics on Spark by sub-sampling.

A query is evaluated on many random half-size subsets of a privacy unit
(shoppers or purchases) in one Spark job, and every cell of its result is
released as the value of one random subset plus Gaussian noise whose
variance is the spread across subsets over twice a mutual-information bound.
Cells that some subset cannot answer are refused.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
