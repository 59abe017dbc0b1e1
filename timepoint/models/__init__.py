"""Models trained on visit data.

Models are fitted with aggregations and applied with joins, so their parameters, which grow with the
network, stay on the cluster as tables. Integer sums make every fit deterministic.
"""
