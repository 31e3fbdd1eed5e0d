"""quarry: analytics jobs written as plain PySpark DataFrame functions.

Sub-packages:

* ``sources``   - readers and writers (text, CSV, JSON, Parquet, Avro, JDBC, LIBSVM, catalog tables).
* ``functions`` - Column-expression helpers (log parsing, dates, URLs, tokens, seeded hashing).
* ``operators`` - DataFrame -> DataFrame operators (data quality, relational, graph, statistics,
  features, models, similarity, evaluation).
* ``streaming`` - Structured Streaming helpers and stream jobs.
* ``plans``     - end-to-end jobs that read named tables from a folder and return a DataFrame.
"""

__version__ = "0.1.0"
