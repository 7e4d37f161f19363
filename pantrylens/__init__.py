"""Food-insecurity analytics on Apache Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions for scores, labels, exact rounding and report formatting.
- ``operators``: DataFrame-to-DataFrame analyses and their shared skew-resistant helpers.
- ``model``: training, evaluation and inference for the ZIP risk random forest.
- ``sources``: schema definitions, source readers, the table store and file exports.
- ``streaming``: Structured Streaming jobs that keep results up to date.
- ``plans``: named queries and jobs that connect these layers to input and output directories.
"""

__version__ = "0.1.0"
