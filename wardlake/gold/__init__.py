"""Gold-layer metrics and data marts, implemented as DataFrame transformations of silver tables."""
