"""crashlens: road-accident analytics on Spark.

The library turns a flat, party-level accident feed (one row per driver, rider,
pedestrian or object, with the accident's fields repeated on every row) into a
star schema and answers descriptive, drill-down and inferential questions over it.

Layout:

* ``sources``   - reading the raw feed (Parquet or Big5/cp950 CSV), the code lists,
                  the stored star schema, and the CSV exports.
* ``functions`` - column expressions: date parts, periods, categories, flags,
                  exact half-up percentages and statistical tails.
* ``operators`` - DataFrame -> DataFrame building blocks: accident numbering,
                  cleaning, reports, dashboard drill-downs, search, inference.
* ``plans``     - whole jobs taking ``(spark, folder)``: each reads a feed folder and
                  returns the DataFrame of one question.
* ``streaming`` - incremental ingestion of feed files as they arrive.
"""

__version__ = "0.1.0"
