"""Preparing a text corpus for language-model training, on Spark.

Every operator is a ``DataFrame -> DataFrame`` function in a module of its own:

- ``language``: language identification by a small byte-level network;
- ``exact_dedup``, ``simhash``, ``repeated_text``: equal documents, nearly
  equal documents, and long passages that occur again;
- ``mixing``: how often to take each document so that sources reach their shares;
- ``token_files``, ``packing``: token ids as flat files, and training sequences;
- ``credentials``, ``url_rules``: secrets in texts, and pages to leave out;
- ``neighbours``: nearest vectors.

``jobs`` wires them to a folder of tables.  Nothing outside this package uses it.
"""
