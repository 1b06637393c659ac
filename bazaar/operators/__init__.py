"""DataFrame operators: cleaning, rollups, the order fact, marts, measures, experiments,
quality, contracts and the status feed."""
