"""Models that suggest missing metadata and references, trained on the values that are present.

The models are count tables. Training is an aggregation and prediction is a join, so both are
deterministic and neither is limited by the number of examples, features or classes.
"""
