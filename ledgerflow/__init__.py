"""ledgerflow: billing and revenue-recognition analytics on Spark.

The package is organised as

* ``sources``   -- declared table schemas, loaders with load-time code
  normalisation, snapshot writers and the remote (JDBC) sales feed;
* ``functions`` -- column expressions shared by the jobs (signed amounts,
  fiscal windows, text keys, code normalisation);
* ``operators`` -- reusable DataFrame operators (rule scoring and matching,
  latest versions, net totals, validity intervals, tax pairing, ...);
* ``plans``     -- the report jobs built from those operators;
* ``streaming`` -- Structured Streaming versions of the journal, invoice,
  sales and schedule jobs.

Every job is a pure function from DataFrames (or a table folder) to a
DataFrame; nothing is collected to the driver.
"""

__version__ = "0.1.0"
