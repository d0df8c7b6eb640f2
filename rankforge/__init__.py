"""rankforge: learning-to-rank datasets from web crawls, built on Spark DataFrames.

The package turns crawl records, a document id list, precomputed PageRank
scores, a query set and relevance judgments into scored query-document pairs
and LETOR cross-validation folds.  Every step is a function from DataFrames to
DataFrames, so Catalyst sees one plan per job and Spark distributes the work.

Subpackages:

* ``sources``   readers for crawl tables, WARC files, SequenceFiles, id lists,
                PageRank lines, TREC judgments and LETOR files
* ``functions`` column expressions: HTML text extraction, tokenizing, URL
                hosts, LETOR line formatting and parsing
* ``operators`` DataFrame operators: crawl filters, the text model, term
                vectors, pair scoring, normalization, folds, the feature store
* ``plans``     whole jobs that read a folder of tables and run the operators
* ``streaming`` Structured Streaming versions of the crawl-maintenance jobs
* ``sinks``     writers for feature tables, LETOR text and fold files
"""

__version__ = "0.1.0"
