"""Models trained on price and monitoring data.

Training makes several passes over its input, so these functions materialize it in a `Workspace`.
"""
