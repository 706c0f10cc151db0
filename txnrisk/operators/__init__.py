"""DataFrame-in, DataFrame-out transformations. None of them writes to an output sink."""
