"""DataFrame -> DataFrame building blocks: encoding, scaling, sampling, weights, search,
ranking, profiling and nearest-neighbour work."""
