"""DataFrame-to-DataFrame building blocks.

Apart from the iterative graph algorithms, which test convergence each round,
none of them triggers an action.
"""
