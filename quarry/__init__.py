"""quarry: batch and streaming data-preparation jobs built on Spark DataFrames.

Subpackages:

* ``sources``   - readers and writers (CSV, delimited text, JSON, Parquet, JDBC, cell tables)
* ``functions`` - column expressions for strict parsing of text fields
* ``operators`` - reusable DataFrame -> DataFrame transforms (type-2 history, profiles,
                  nesting, text parsing, layout, graph and model operators)
* ``plans``     - end-to-end jobs over the project's tables, one function per job
* ``streaming`` - Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
