"""Topic analytics for dated news archives, built on Spark SQL and Spark ML.

Subpackages:

* ``sources``: readers for the XML archive, bag-of-words files and vocabularies;
* ``functions``: column expressions for text cleaning, tokens, terms and keywords;
* ``operators``: DataFrame operators (analyzers, vocabularies, ids, scoring, LDA);
* ``plans``: end-to-end jobs (daily sector topics, selections, article table);
* ``streaming``: incremental ingest and daily topics over a stream of deliveries.
"""
