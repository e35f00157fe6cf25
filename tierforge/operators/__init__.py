"""Domain-agnostic ``DataFrame -> DataFrame`` operators.

All operators assume that keys may be heavily skewed. They pre-aggregate before shuffling, structure
joins so that Spark can split skewed partitions, and apply window functions only to bounded groups.
"""
