"""DataFrame-to-DataFrame operators: instalment credit, till lines, segments, baskets and profiles."""
