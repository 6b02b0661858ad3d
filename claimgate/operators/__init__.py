"""DataFrame-to-DataFrame operators: contracts, controls, gates, promotion, evidence, analytics."""
