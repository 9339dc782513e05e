"""DataFrame -> DataFrame operators: ingest, summary, keyword index, search,
period split, feed messages, listing updates and data checks."""
