"""shelfmark: Spark jobs and reports for a lending library.

The package turns raw topic messages and catalogue tables into a validated
book catalogue, live loan popularity, TF-IDF book recommendations and the
reports a library front end shows.  Every function is DataFrame in,
DataFrame out; only ``sources`` and ``streaming`` touch storage.

Layout:

* ``sources``    -- table, topic and file readers; versioned table writers.
* ``functions``  -- column expressions (JSON fields, ISBN cleaning, search
  patterns, windows).
* ``operators``  -- the relational building blocks (parsing, windowed
  counts, catalogue resolution, similarity, reports).
* ``plans``      -- whole jobs and queries over a folder of tables.
* ``streaming``  -- Structured Streaming jobs built from the same operators.
"""

__all__ = ["session"]
