"""foodlens: Spark jobs for restaurant listings, store pages, review comments and the restaurant topic.

The package is a set of plain functions:

* ``functions``  column expressions (text cleaning, province detection, JSON codecs)
* ``operators``  DataFrame -> DataFrame transformations (filters, joins, aggregates, extraction)
* ``sources``    readers and writers for listing CSV folders, index tables, topic folders and pages
* ``streaming``  Structured Streaming jobs over the restaurant topic and the index folder
* ``plans``      whole jobs that read named tables, write their outputs and return the result
"""

__version__ = "0.1.0"
