"""medweave: link free-text medicine descriptions to a three-level vocabulary on Spark.

Each distinct description ends with one concept (substance, product or
supplier product) or one stated reason for rejection. The results are for
analysis of prescribing data, not for direct patient care.
"""

__version__ = "0.1.0"
