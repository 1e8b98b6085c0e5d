"""Text preprocessing for LLM training: filtering, deduplication, archives and token files.

Operators are DataFrame-to-DataFrame transformations. Spark partitions, joins and groups the data;
each task processes text as Arrow arrays in batches of a few megabytes. Nothing else in the
library imports this package.
"""
